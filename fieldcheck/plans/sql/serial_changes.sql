-- Devices recorded under two or more serials at a site, with when each serial was seen.
WITH s AS (
  SELECT site, equipment_id, serial, min(time_tested) AS first_seen, max(time_tested) AS last_seen, CAST(count(*) AS BIGINT) AS rows
  FROM sensor_tests WHERE equipment_id IS NOT NULL AND serial IS NOT NULL AND serial <> '' GROUP BY ALL
)
SELECT * FROM s WHERE (site, equipment_id) IN (SELECT site, equipment_id FROM s GROUP BY ALL HAVING count(*) >= 2)
