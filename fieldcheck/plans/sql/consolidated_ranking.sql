-- Devices ranked across registered sites by total failed days in the quarter.
WITH t AS (
  SELECT site, equipment_id, serial, CAST(time_tested AS DATE) AS test_date, outcome FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL AND site IN (SELECT site FROM site_registry)
), f AS (
  SELECT site, equipment_id, count(DISTINCT test_date) AS failed_days FROM t WHERE outcome = 'fail' GROUP BY ALL
), c AS (
  SELECT site, equipment_id, serial, count(*) AS n FROM t WHERE serial IS NOT NULL GROUP BY ALL
), best AS (
  SELECT site, equipment_id, serial,
         row_number() OVER (PARTITION BY site, equipment_id ORDER BY n DESC, serial ASC) AS rk FROM c
), rep AS (
  SELECT f.site, f.equipment_id, coalesce(b.serial, '') AS serial, f.failed_days, r.site_order
  FROM f LEFT JOIN best b ON b.site = f.site AND b.equipment_id = f.equipment_id AND b.rk = 1
  JOIN site_registry r ON r.site = f.site
), dev AS (
  SELECT equipment_id, arg_min(serial, site_order) AS serial, CAST(sum(failed_days) AS BIGINT) AS total_failed_days,
         string_agg(site, ', ' ORDER BY site) AS sites_affected
  FROM rep GROUP BY equipment_id
)
SELECT CAST(row_number() OVER (ORDER BY total_failed_days DESC, equipment_id ASC) AS INTEGER) AS rank,
       equipment_id, serial, total_failed_days, sites_affected
FROM dev
