-- Maximal runs of consecutive failed calendar days per site and device, all history.
WITH f AS (
  SELECT DISTINCT site, equipment_id, CAST(time_tested AS DATE) AS d FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND outcome = 'fail'
), g AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY site, equipment_id ORDER BY d) AS INTEGER) AS island FROM f
)
SELECT site, equipment_id, min(d) AS streak_start, max(d) AS streak_end,
       CAST(max(d) - min(d) + 1 AS INTEGER) AS days
FROM g GROUP BY site, equipment_id, island
