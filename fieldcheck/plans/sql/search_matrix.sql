-- Matrix rows of the default site and month whose lower-cased device id matches '^gd-0', plus the metric rows.
WITH d AS (
  SELECT DISTINCT equipment_id FROM sensor_tests
  WHERE site = 'Kestrel Deep' AND equipment_id IS NOT NULL
    AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
)
SELECT 'device' AS row_kind, equipment_id AS row_label FROM d WHERE regexp_matches(lower(equipment_id), '^gd-0')
UNION ALL
SELECT 'metric', name FROM (VALUES ('Total Failures'), ('Failure Rate'), ('Availability')) v(name)
WHERE EXISTS (SELECT 1 FROM d)
