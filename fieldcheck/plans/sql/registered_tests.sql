-- Test rows of registered sites with the registry position.
SELECT t.test_id, t.site, r.site_order, t.equipment_id, t.time_tested, t.outcome
FROM sensor_tests t JOIN site_registry r ON r.site = t.site
