-- Display tag of each matrix row of the default site and month for the search '^gd-0'.
WITH d AS (
  SELECT DISTINCT equipment_id FROM sensor_tests
  WHERE site = 'Kestrel Deep' AND equipment_id IS NOT NULL
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
), n AS (SELECT DISTINCT equipment_id FROM equipment_notes WHERE site = 'Kestrel Deep')
SELECT 'device' AS row_kind, d.equipment_id AS row_label,
       CASE WHEN regexp_matches(lower(d.equipment_id), '^gd-0') AND n.equipment_id IS NOT NULL THEN 'highlight_with_notes'
            WHEN regexp_matches(lower(d.equipment_id), '^gd-0') THEN 'highlight'
            WHEN n.equipment_id IS NOT NULL THEN 'has_notes' ELSE '' END AS tag
FROM d LEFT JOIN n ON n.equipment_id = d.equipment_id
UNION ALL
SELECT 'metric', name, 'metric_row' FROM (VALUES ('Total Failures'), ('Failure Rate'), ('Availability')) v(name)
WHERE EXISTS (SELECT 1 FROM d)
