-- First-minute verdict grid of the default site and month: one row per device and tested date.
WITH m AS (
  SELECT equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE site = 'Kestrel Deep' AND equipment_id IS NOT NULL
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY ALL
), dd AS (
  SELECT equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed FROM m GROUP BY ALL
)
SELECT e.equipment_id, d.test_date,
       CASE WHEN dd.first_failed IS NULL THEN '-' WHEN dd.first_failed THEN 'fail' ELSE 'pass' END AS cell
FROM (SELECT DISTINCT equipment_id FROM dd) e CROSS JOIN (SELECT DISTINCT test_date FROM dd) d
LEFT JOIN dd ON dd.equipment_id = e.equipment_id AND dd.test_date = d.test_date
