-- Per site over all history: rows, first and last test date, exact distinct devices.
SELECT site, CAST(count(*) AS BIGINT) AS total_records, min(CAST(time_tested AS DATE)) AS first_date,
       max(CAST(time_tested AS DATE)) AS last_date, CAST(count(DISTINCT equipment_id) AS BIGINT) AS unique_equipment
FROM sensor_tests GROUP BY site
