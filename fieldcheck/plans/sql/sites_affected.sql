-- Per failing device, its distinct failing registered sites sorted and joined by ', '.
WITH p AS (
  SELECT DISTINCT equipment_id, site FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL AND outcome = 'fail' AND site IN (SELECT site FROM site_registry)
)
SELECT equipment_id, string_agg(site, ', ' ORDER BY site) AS sites_affected, CAST(count(*) AS INTEGER) AS site_count
FROM p GROUP BY equipment_id
