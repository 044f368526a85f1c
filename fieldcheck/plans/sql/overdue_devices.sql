-- Devices whose latest test by the as-of date is older than the last seven days.
WITH l AS (
  SELECT site, equipment_id, max(CAST(time_tested AS DATE)) AS last_test_date FROM sensor_tests
  WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) <= DATE '2026-05-31' GROUP BY ALL
)
SELECT site, equipment_id, last_test_date, CAST(DATE '2026-05-31' - last_test_date AS INTEGER) AS days_since
FROM l WHERE last_test_date < DATE '2026-05-25'
