-- Per site, the ten devices with the most failed days in the quarter.
WITH f AS (
  SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS failed_days
  FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL AND outcome = 'fail'
  GROUP BY ALL
), r AS (
  SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY failed_days DESC, equipment_id) AS INTEGER) AS rank,
         equipment_id, failed_days FROM f
)
SELECT * FROM r WHERE rank <= 10
