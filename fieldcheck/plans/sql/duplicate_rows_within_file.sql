-- Rows dropped as in-file duplicates of a device and second, with the row kept.
WITH hm(header, column_name) AS (VALUES
  ('Equipment Id', 'equipment_id'), ('Serial', 'serial'), ('Equipment Type', 'equipment_type'),
  ('Employee', 'employee_id'), ('Name', 'technician_name'), ('Section', 'section'), ('Shift', 'shift'),
  ('Time Tested', 'time_tested'), ('Gas Type', 'gas_type'), ('Measured Value', 'measured_value'), ('Outcome', 'outcome'),
  ('equipment_id', 'equipment_id'), ('serial', 'serial'), ('equipment_type', 'equipment_type'),
  ('employee_id', 'employee_id'), ('technician_name', 'technician_name'), ('section', 'section'), ('shift', 'shift'),
  ('time_tested', 'time_tested'), ('gas_type', 'gas_type'), ('measured_value', 'measured_value'), ('outcome', 'outcome')
), h AS (
  SELECT file_id, i, headers[i] AS header FROM (SELECT file_id, headers, generate_subscripts(headers, 1) AS i FROM report_files WHERE headers IS NOT NULL)
), hp AS (
  SELECT h.file_id, hm.column_name, min(h.i) AS p FROM h JOIN hm ON hm.header = h.header GROUP BY ALL
), lay AS (
  SELECT f.file_id, f.site, f.headers IS NOT NULL AS readable,
         max(CASE WHEN column_name = 'equipment_id' THEN p END) AS p_eq, max(CASE WHEN column_name = 'serial' THEN p END) AS p_serial,
         max(CASE WHEN column_name = 'equipment_type' THEN p END) AS p_type, max(CASE WHEN column_name = 'employee_id' THEN p END) AS p_emp,
         max(CASE WHEN column_name = 'technician_name' THEN p END) AS p_name, max(CASE WHEN column_name = 'section' THEN p END) AS p_section,
         max(CASE WHEN column_name = 'shift' THEN p END) AS p_shift, max(CASE WHEN column_name = 'time_tested' THEN p END) AS p_time,
         max(CASE WHEN column_name = 'gas_type' THEN p END) AS p_gas, max(CASE WHEN column_name = 'measured_value' THEN p END) AS p_value,
         max(CASE WHEN column_name = 'outcome' THEN p END) AS p_outcome
  FROM report_files f LEFT JOIN hp ON hp.file_id = f.file_id GROUP BY f.file_id, f.site, f.headers IS NOT NULL
), acc AS (
  SELECT * FROM lay WHERE readable AND p_eq IS NOT NULL AND p_time IS NOT NULL AND p_outcome IS NOT NULL
), bound AS (
  SELECT r.file_id, r.row_no, a.site, r.cells,
         r.cells[a.p_eq] AS equipment_id,
         CASE WHEN a.p_serial IS NULL THEN '' ELSE r.cells[a.p_serial] END AS serial,
         CASE WHEN a.p_type IS NULL THEN '' ELSE r.cells[a.p_type] END AS equipment_type,
         CASE WHEN a.p_emp IS NULL THEN '' ELSE r.cells[a.p_emp] END AS employee_id,
         CASE WHEN a.p_name IS NULL THEN '' ELSE r.cells[a.p_name] END AS technician_name,
         CASE WHEN a.p_section IS NULL THEN '' ELSE r.cells[a.p_section] END AS section,
         CASE WHEN a.p_shift IS NULL THEN '' ELSE r.cells[a.p_shift] END AS shift,
         CASE WHEN a.p_gas IS NULL THEN '' ELSE r.cells[a.p_gas] END AS gas_type,
         CASE WHEN a.p_value IS NULL THEN '0.0' ELSE r.cells[a.p_value] END AS measured_value,
         r.cells[a.p_time] AS raw_time,
         r.cells[a.p_outcome] AS outcome
  FROM report_rows r JOIN acc a ON a.file_id = r.file_id
), timed AS (
  SELECT *, date_trunc('second', coalesce(
           try_strptime(raw_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']),
           try_strptime(raw_time, '%m/%d/%Y %H:%M'),
           CASE WHEN regexp_full_match(raw_time, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                 AND CAST(raw_time AS DOUBLE) > 1 AND CAST(raw_time AS DOUBLE) < 90000
                THEN TIMESTAMP '1899-12-30 00:00:00' + to_milliseconds(CAST(round(CAST(raw_time AS DOUBLE) * 86400000) AS BIGINT)) END
         )) AS time_tested
  FROM bound
), ranked AS (
  SELECT *, min(row_no) OVER (PARTITION BY file_id, equipment_id, time_tested) AS kept_row_no FROM timed WHERE time_tested IS NOT NULL
)
SELECT file_id, row_no, kept_row_no, equipment_id, time_tested FROM ranked WHERE row_no <> kept_row_no
