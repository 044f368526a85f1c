-- One alert per failing device-day: earliest failing time and number of failing rows.
SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date, min(time_tested) AS first_fail_time,
       CAST(count(*) AS BIGINT) AS failing_rows
FROM sensor_tests WHERE equipment_id IS NOT NULL AND outcome = 'fail' GROUP BY ALL
