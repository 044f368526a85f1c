-- Registry after adding the trimmed, non-blank site names of the facts that are not registered.
WITH c AS (SELECT DISTINCT trim(site) AS site FROM sensor_tests WHERE trim(site) <> ''),
new AS (SELECT site FROM c WHERE site NOT IN (SELECT site FROM site_registry))
SELECT site_order, site, db_file FROM site_registry
UNION ALL
SELECT CAST((SELECT max(site_order) FROM site_registry) + row_number() OVER (ORDER BY site) AS INTEGER),
       site, 'audit_' || replace(lower(site), ' ', '_') || '.db' FROM new
