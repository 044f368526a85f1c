-- Median reading per sensor in the 30 days to 2026-05-31 against all earlier readings, copies counted once.
WITH t AS (
  SELECT DISTINCT site, equipment_id, serial, equipment_type, employee_id, technician_name, section, shift,
         time_tested, gas_type, measured_value, outcome, source_file, source_row
  FROM sensor_tests WHERE isfinite(measured_value)
), r AS (
  SELECT equipment_id, serial, upper(regexp_replace(gas_type, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS gas, measured_value AS v,
         CAST(time_tested AS DATE) >= DATE '2026-05-02' AS recent
  FROM t WHERE CAST(time_tested AS DATE) <= DATE '2026-05-31'
)
SELECT equipment_id, serial, gas, count(*) FILTER (recent) AS recent_tests, count(*) FILTER (NOT recent) AS earlier_tests,
       median(v) FILTER (recent) AS recent_median, median(v) FILTER (NOT recent) AS earlier_median,
       CASE WHEN earlier_median <> 0 THEN recent_median / earlier_median END AS ratio
FROM r WHERE equipment_id <> '' AND serial <> '' AND gas <> ''
GROUP BY equipment_id, serial, gas HAVING recent_tests > 0 AND earlier_tests > 0
