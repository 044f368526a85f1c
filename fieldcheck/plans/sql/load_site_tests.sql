-- Stored facts of registered sites with registry position and test date.
SELECT t.test_id, t.site, r.site_order, t.equipment_id, t.serial, t.equipment_type, t.employee_id, t.technician_name,
       t.section, t.shift, t.time_tested, t.gas_type, t.measured_value, t.outcome, t.source_file, t.source_row,
       t.imported_at, CAST(t.time_tested AS DATE) AS test_date
FROM sensor_tests t JOIN site_registry r ON r.site = t.site
