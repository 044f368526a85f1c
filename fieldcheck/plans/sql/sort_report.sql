-- Matrix rows of the default site and month ordered by failed days, most first, then metric rows.
WITH m AS (
  SELECT equipment_id, date_trunc('minute', time_tested) AS minute, bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE site = 'Kestrel Deep' AND equipment_id IS NOT NULL
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY ALL
), dd AS (
  SELECT equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed FROM m GROUP BY ALL
), dev AS (
  SELECT equipment_id, count(*) FILTER (WHERE first_failed) AS failed FROM dd GROUP BY equipment_id
), n AS (SELECT count(*) AS c FROM dev)
SELECT CAST(row_number() OVER (ORDER BY failed DESC, equipment_id) AS INTEGER) AS position, 'device' AS row_kind,
       equipment_id AS row_label, CAST(failed AS VARCHAR) AS cell FROM dev
UNION ALL
SELECT CAST(n.c + i AS INTEGER), 'metric', name, cell
FROM n, (VALUES (1, 'Total Failures', '0'), (2, 'Failure Rate', ''), (3, 'Availability', '')) v(i, name, cell)
WHERE n.c > 0
