-- Peak daily failed devices and number of dates per registered site, plus an all-sites row.
WITH dd AS (
  SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS any_failed
  FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL AND site IN (SELECT site FROM site_registry)
  GROUP BY ALL
), tr AS (
  SELECT site, test_date, count(*) FILTER (WHERE any_failed) AS fail, count(*) AS total_tests,
         count(*) FILTER (WHERE any_failed) / count(*) AS failure_rate
  FROM dd GROUP BY site, test_date
)
SELECT site, CAST(max(fail) AS BIGINT) AS peak_fail, CAST(count(DISTINCT test_date) AS BIGINT) AS dates FROM tr GROUP BY site
UNION ALL
SELECT NULL, CAST(max(fail) AS BIGINT), CAST(count(DISTINCT test_date) AS BIGINT) FROM tr
