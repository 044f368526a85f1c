-- Daily device pass/fail counts and failure rate for every site name in the facts.
WITH dd AS (
  SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS any_failed
  FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL
  GROUP BY ALL
)
SELECT site, test_date,
       CAST(count(*) FILTER (WHERE NOT any_failed) AS BIGINT) AS pass,
       CAST(count(*) FILTER (WHERE any_failed) AS BIGINT) AS fail,
       CAST(count(*) AS BIGINT) AS total_tests,
       count(*) FILTER (WHERE any_failed) / count(*) AS failure_rate
FROM dd GROUP BY site, test_date
