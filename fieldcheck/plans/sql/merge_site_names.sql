-- Tests and notes stored under another spelling of a registered site, and where they belong.
WITH names AS (
  SELECT site FROM sensor_tests UNION SELECT site FROM equipment_notes
), moves AS (
  SELECT n.site AS old_site, arg_min(r.site, r.site_order) AS new_site
  FROM names n JOIN site_registry r ON r.db_file = 'audit_' || replace(lower(n.site), ' ', '_') || '.db'
  WHERE n.site NOT IN (SELECT site FROM site_registry) GROUP BY n.site
)
SELECT 'test' AS kind, test_id AS row_id, old_site, new_site FROM sensor_tests JOIN moves ON site = old_site
UNION ALL
SELECT 'note', note_id, old_site, new_site FROM equipment_notes JOIN moves ON site = old_site
