-- Per site and date of the month: first-test failures, failure rate and availability, with text.
WITH m AS (
  SELECT site, equipment_id, date_trunc('minute', time_tested) AS minute,
         bool_or(outcome IS NOT DISTINCT FROM 'fail') AS failed
  FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY ALL
), dd AS (
  SELECT site, equipment_id, CAST(minute AS DATE) AS test_date, arg_min(failed, minute) AS first_failed FROM m GROUP BY ALL
), k AS (
  SELECT site, test_date, CAST(count(*) FILTER (WHERE first_failed) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS d
  FROM dd GROUP BY ALL
), p AS (
  SELECT *, n * 10000 // d AS q1, n * 10000 % d AS r1, (d - n) * 10000 // d AS q2, (d - n) * 10000 % d AS r2 FROM k
), u AS (
  SELECT *, q1 + CASE WHEN 2 * r1 > d OR (2 * r1 = d AND q1 % 2 = 1) THEN 1 ELSE 0 END AS u1,
            q2 + CASE WHEN 2 * r2 > d OR (2 * r2 = d AND q2 % 2 = 1) THEN 1 ELSE 0 END AS u2 FROM p
)
SELECT site, test_date, n AS total_failures, d AS devices, n / d AS failure_rate, 1 - n / d AS availability,
       CAST(u1 // 100 AS VARCHAR) || '.' || lpad(CAST(u1 % 100 AS VARCHAR), 2, '0') || '%' AS failure_rate_text,
       CAST(u2 // 100 AS VARCHAR) || '.' || lpad(CAST(u2 % 100 AS VARCHAR), 2, '0') || '%' AS availability_text
FROM u
