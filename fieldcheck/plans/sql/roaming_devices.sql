-- Devices seen at two or more site names, with the sorted names.
SELECT equipment_id, CAST(count(DISTINCT site) AS INTEGER) AS site_count, string_agg(DISTINCT site, ', ' ORDER BY site) AS sites
FROM sensor_tests WHERE equipment_id IS NOT NULL GROUP BY equipment_id HAVING count(DISTINCT site) >= 2
