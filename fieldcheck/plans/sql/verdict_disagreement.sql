-- Per site and date, device-days whose first minute passes but which fail later.
WITH m AS (
  SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  GROUP BY ALL
), dd AS (
  SELECT site, equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed,
         bool_or(failed) AS any_failed FROM m GROUP BY ALL
)
SELECT site, test_date, CAST(count(*) FILTER (WHERE NOT first_failed AND any_failed) AS BIGINT) AS hidden_failures,
       CAST(count(*) FILTER (WHERE any_failed) AS BIGINT) AS any_failures
FROM dd GROUP BY ALL HAVING count(*) FILTER (WHERE NOT first_failed AND any_failed) > 0
