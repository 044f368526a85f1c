-- Test rows whose calendar date lies in the default month.
SELECT test_id, site, equipment_id, serial, time_tested, outcome, CAST(time_tested AS DATE) AS test_date
FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
