-- Status matrix cells of the default site and month: device rows, failed column and metric rows.
WITH m AS (
  SELECT equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE site = 'Kestrel Deep' AND equipment_id IS NOT NULL
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY ALL
), dd AS (
  SELECT equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed FROM m GROUP BY ALL
), dev AS (
  SELECT equipment_id, CAST(row_number() OVER (ORDER BY equipment_id) AS INTEGER) AS row_order,
         count(*) FILTER (WHERE first_failed) AS failed
  FROM dd GROUP BY equipment_id
), dates AS (SELECT DISTINCT test_date FROM dd),
nd AS (SELECT count(*) AS n FROM dev),
k AS (
  SELECT test_date, count(*) FILTER (WHERE first_failed) AS n, count(*) AS d FROM dd GROUP BY test_date
), p AS (
  SELECT *, n * 10000 // d AS q1, n * 10000 % d AS r1, (d - n) * 10000 // d AS q2, (d - n) * 10000 % d AS r2 FROM k
), u AS (
  SELECT *, q1 + CASE WHEN 2 * r1 > d OR (2 * r1 = d AND q1 % 2 = 1) THEN 1 ELSE 0 END AS u1,
            q2 + CASE WHEN 2 * r2 > d OR (2 * r2 = d AND q2 % 2 = 1) THEN 1 ELSE 0 END AS u2 FROM p
)
SELECT dev.row_order, 'device' AS row_kind, dev.equipment_id AS row_label, strftime(dates.test_date, '%Y-%m-%d') AS column_label,
       CASE WHEN dd.first_failed IS NULL THEN '-' WHEN dd.first_failed THEN 'fail' ELSE 'pass' END AS cell
FROM dev CROSS JOIN dates LEFT JOIN dd ON dd.equipment_id = dev.equipment_id AND dd.test_date = dates.test_date
UNION ALL
SELECT row_order, 'device', equipment_id, 'failed', CAST(failed AS VARCHAR) FROM dev
UNION ALL
SELECT CAST(nd.n + 1 AS INTEGER), 'metric', 'Total Failures', strftime(test_date, '%Y-%m-%d'), CAST(u.n AS VARCHAR) FROM u, nd
UNION ALL
SELECT CAST(nd.n + 2 AS INTEGER), 'metric', 'Failure Rate', strftime(test_date, '%Y-%m-%d'),
       CAST(u1 // 100 AS VARCHAR) || '.' || lpad(CAST(u1 % 100 AS VARCHAR), 2, '0') || '%' FROM u, nd
UNION ALL
SELECT CAST(nd.n + 3 AS INTEGER), 'metric', 'Availability', strftime(test_date, '%Y-%m-%d'),
       CAST(u2 // 100 AS VARCHAR) || '.' || lpad(CAST(u2 % 100 AS VARCHAR), 2, '0') || '%' FROM u, nd
UNION ALL
SELECT CAST(nd.n + i AS INTEGER), 'metric', name, 'failed', cell
FROM nd, (VALUES (1, 'Total Failures', '0'), (2, 'Failure Rate', ''), (3, 'Availability', '')) v(i, name, cell)
WHERE EXISTS (SELECT 1 FROM dd)
