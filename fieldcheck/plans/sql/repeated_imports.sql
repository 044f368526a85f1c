-- Stored rows equal in every column but id and storage time, grouped, with two or more copies.
SELECT site, source_file, source_row, equipment_id, time_tested, CAST(count(*) AS BIGINT) AS copies,
       min(test_id) AS first_test_id, min(imported_at) AS first_imported_at
FROM sensor_tests
GROUP BY site, equipment_id, serial, equipment_type, employee_id, technician_name, section, shift,
         time_tested, gas_type, measured_value, outcome, source_file, source_row
HAVING count(*) >= 2
