-- Each tested site and device with whether it has any note at that site.
SELECT DISTINCT t.site, t.equipment_id,
       EXISTS (SELECT 1 FROM equipment_notes n WHERE n.site = t.site AND n.equipment_id = t.equipment_id) AS has_notes
FROM sensor_tests t WHERE t.equipment_id IS NOT NULL
