-- Every site name of the registry or the facts with storage name, report label and registration.
WITH n AS (SELECT site FROM site_registry UNION SELECT site FROM sensor_tests)
SELECT site, 'audit_' || replace(lower(site), ' ', '_') || '.db' AS storage_name, substr(site, 1, 31) AS report_label,
       site IN (SELECT site FROM site_registry) AS registered
FROM n
