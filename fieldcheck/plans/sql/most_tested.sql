-- Per site, the five devices tested on the most distinct days over all history.
WITH t AS (
  SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS tested_days
  FROM sensor_tests WHERE equipment_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY tested_days DESC, equipment_id) AS INTEGER) AS rank,
         equipment_id, tested_days FROM t
)
SELECT * FROM r WHERE rank <= 5
