-- Per site and device tested on two or more dates in the quarter: longest run of untested days.
WITH d AS (
  SELECT DISTINCT site, equipment_id, CAST(time_tested AS DATE) AS test_date FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
), p AS (
  SELECT *, lead(test_date) OVER (PARTITION BY site, equipment_id ORDER BY test_date) AS next_date FROM d
), g AS (
  SELECT site, equipment_id, test_date, next_date, CAST(next_date - test_date - 1 AS INTEGER) AS gap,
         row_number() OVER (PARTITION BY site, equipment_id ORDER BY next_date - test_date DESC, test_date) AS rk,
         count(*) OVER (PARTITION BY site, equipment_id) + 1 AS n
  FROM p WHERE next_date IS NOT NULL
)
SELECT site, equipment_id, CAST(n AS BIGINT) AS tested_days, gap AS gap_days,
       CASE WHEN gap > 0 THEN test_date + 1 END AS gap_start,
       CASE WHEN gap > 0 THEN next_date - 1 END AS gap_end
FROM g WHERE rk = 1
