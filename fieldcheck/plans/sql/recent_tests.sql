-- Test rows from 30 days before the as-of date through it.
SELECT test_id, site, equipment_id, time_tested, outcome, CAST(time_tested AS DATE) AS test_date
FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-05-01' AND DATE '2026-05-31'
