-- Per site and device, the most frequent non-NULL serial in the quarter (ties: smallest), '' if none.
WITH t AS (
  SELECT site, equipment_id, serial FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL
), c AS (
  SELECT site, equipment_id, serial, count(*) AS n FROM t WHERE serial IS NOT NULL GROUP BY ALL
), best AS (
  SELECT site, equipment_id, serial,
         row_number() OVER (PARTITION BY site, equipment_id ORDER BY n DESC, serial ASC) AS rk
  FROM c
)
SELECT d.site, d.equipment_id, coalesce(b.serial, '') AS serial
FROM (SELECT DISTINCT site, equipment_id FROM t) d
LEFT JOIN best b ON b.site = d.site AND b.equipment_id = d.equipment_id AND b.rk = 1
