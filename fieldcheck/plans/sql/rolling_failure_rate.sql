-- Seven-day trailing failure rate per registered site over the quarter's trend rows.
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
SELECT a.site, a.test_date, CAST(sum(b.fail) AS BIGINT) AS rolling_fail, CAST(sum(b.total_tests) AS BIGINT) AS rolling_total,
       sum(b.fail) / sum(b.total_tests) AS rolling_rate
FROM tr a JOIN tr b ON b.site = a.site AND b.test_date BETWEEN a.test_date - 6 AND a.test_date
GROUP BY a.site, a.test_date
