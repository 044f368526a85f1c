-- Per registered site and week from Monday in the quarter: devices, device-days and failures.
WITH m AS (
  SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute, bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND site IN (SELECT site FROM site_registry)
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  GROUP BY ALL
), dd AS (
  SELECT site, equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed, bool_or(failed) AS any_failed
  FROM m GROUP BY ALL
)
SELECT site, CAST(date_trunc('week', test_date) AS DATE) AS week_start,
       CAST(count(DISTINCT equipment_id) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS device_days,
       CAST(count(*) FILTER (WHERE any_failed) AS BIGINT) AS failed_device_days,
       CAST(count(*) FILTER (WHERE first_failed) AS BIGINT) AS first_test_failures,
       count(*) FILTER (WHERE first_failed) / count(*) AS first_failure_rate
FROM dd GROUP BY ALL
