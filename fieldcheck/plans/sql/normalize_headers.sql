-- Each header of each readable file with the stored column name it maps to exactly, or NULL.
WITH hm(header, column_name) AS (VALUES
  ('Equipment Id', 'equipment_id'), ('Serial', 'serial'), ('Equipment Type', 'equipment_type'),
  ('Employee', 'employee_id'), ('Name', 'technician_name'), ('Section', 'section'), ('Shift', 'shift'),
  ('Time Tested', 'time_tested'), ('Gas Type', 'gas_type'), ('Measured Value', 'measured_value'), ('Outcome', 'outcome'),
  ('equipment_id', 'equipment_id'), ('serial', 'serial'), ('equipment_type', 'equipment_type'),
  ('employee_id', 'employee_id'), ('technician_name', 'technician_name'), ('section', 'section'), ('shift', 'shift'),
  ('time_tested', 'time_tested'), ('gas_type', 'gas_type'), ('measured_value', 'measured_value'), ('outcome', 'outcome')
), h AS (
  SELECT file_id, i, headers[i] AS header FROM (SELECT file_id, headers, generate_subscripts(headers, 1) AS i FROM report_files WHERE headers IS NOT NULL)
)
SELECT h.file_id, CAST(h.i - 1 AS INTEGER) AS position, h.header, hm.column_name FROM h LEFT JOIN hm ON hm.header = h.header
