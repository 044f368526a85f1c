-- Daily device pass/fail counts and failure rate per registered site, worst-of-day verdict.
WITH t AS (
  SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date, outcome
  FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL
    AND site IN (SELECT site FROM site_registry)
), dd AS (
  SELECT site, equipment_id, test_date, bool_or(outcome IS NOT DISTINCT FROM 'fail') AS any_failed
  FROM t GROUP BY ALL
)
SELECT dd.site, r.site_order, test_date,
       CAST(count(*) FILTER (WHERE NOT any_failed) AS BIGINT) AS pass,
       CAST(count(*) FILTER (WHERE any_failed) AS BIGINT) AS fail,
       CAST(count(*) AS BIGINT) AS total_tests,
       count(*) FILTER (WHERE any_failed) / count(*) AS failure_rate
FROM dd JOIN site_registry r ON r.site = dd.site
GROUP BY dd.site, r.site_order, test_date
