-- Failed devices per failure date and active registered site, zero-filled.
WITH t AS (
  SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date, outcome FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND site IN (SELECT site FROM site_registry)
), dates AS (
  SELECT DISTINCT test_date FROM t WHERE equipment_id IS NOT NULL AND outcome = 'fail'
), active AS (SELECT DISTINCT site FROM t),
counts AS (
  SELECT site, test_date, count(DISTINCT equipment_id) AS n FROM t
  WHERE equipment_id IS NOT NULL AND outcome = 'fail' GROUP BY ALL
)
SELECT d.test_date, a.site, CAST(coalesce(c.n, 0) AS BIGINT) AS failed_devices
FROM dates d CROSS JOIN active a LEFT JOIN counts c ON c.site = a.site AND c.test_date = d.test_date
