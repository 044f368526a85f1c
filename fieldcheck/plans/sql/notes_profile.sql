-- Per site, notes and distinct noted devices.
SELECT site, CAST(count(*) AS BIGINT) AS total_notes, CAST(count(DISTINCT equipment_id) AS BIGINT) AS noted_devices
FROM equipment_notes GROUP BY site
