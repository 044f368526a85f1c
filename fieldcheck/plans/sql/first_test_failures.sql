-- Per site and device, days of the month whose first tested minute failed.
WITH m AS (
  SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY ALL
), dd AS (
  SELECT site, equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed FROM m GROUP BY ALL
)
SELECT site, equipment_id, CAST(count(*) FILTER (WHERE first_failed) AS BIGINT) AS failed FROM dd GROUP BY ALL
