-- Per device and clock minute: failed when any row of the minute is exactly 'fail'.
SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute,
       bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
FROM sensor_tests WHERE equipment_id IS NOT NULL
GROUP BY ALL
