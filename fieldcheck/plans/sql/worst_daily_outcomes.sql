-- Daily verdict failing when any row of the device-day is exactly 'fail'.
SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date,
       bool_or(outcome IS NOT DISTINCT FROM 'fail') AS any_failed
FROM sensor_tests WHERE equipment_id IS NOT NULL GROUP BY ALL
