-- Failures per technician against the failure share of the devices tested, copies counted once.
WITH t AS (
  SELECT DISTINCT site, equipment_id, serial, equipment_type, employee_id, technician_name, section, shift,
         time_tested, gas_type, measured_value, outcome, source_file, source_row
  FROM sensor_tests WHERE equipment_id IS NOT NULL AND employee_id <> ''
), e AS (
  SELECT employee_id, CAST(outcome IS NOT DISTINCT FROM 'fail' AS INT) AS failed,
         avg(CAST(outcome IS NOT DISTINCT FROM 'fail' AS INT)) OVER (PARTITION BY site, equipment_id) AS expected
  FROM t
)
SELECT employee_id, count(*) AS tests, sum(failed) AS failures, sum(expected) AS expected_failures,
       CASE WHEN sum(expected) <> 0 THEN sum(failed) / sum(expected) END AS ratio
FROM e GROUP BY employee_id
