-- Both daily verdicts per device-day: first tested minute fails, and any row fails.
WITH m AS (
  SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests WHERE equipment_id IS NOT NULL GROUP BY ALL
)
SELECT site, equipment_id, CAST(minute AS DATE) AS test_date,
       arg_min(failed, minute) AS first_failed, bool_or(failed) AS any_failed
FROM m GROUP BY ALL
