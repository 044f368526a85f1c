-- Different devices tested and failing in the 31 dates that end on each day, per registered site and over all.
WITH days AS (
  SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date, bool_or(outcome IS NOT DISTINCT FROM 'fail') AS any_failed
  FROM sensor_tests WHERE equipment_id IS NOT NULL AND site IN (SELECT site FROM site_registry) GROUP BY ALL
), reached AS (
  SELECT CAST(d AS DATE) AS as_of, days.*
  FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) AS r(d)
  JOIN days ON test_date BETWEEN CAST(d AS DATE) - 30 AND CAST(d AS DATE)
)
SELECT as_of, site, count(DISTINCT equipment_id) AS tested_devices, count(DISTINCT equipment_id) FILTER (any_failed) AS failed_devices
FROM reached GROUP BY GROUPING SETS ((as_of, site), (as_of))
