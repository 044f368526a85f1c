-- Per site, devices with at least one failed day in the quarter.
SELECT site, CAST(count(DISTINCT equipment_id) AS BIGINT) AS failing_devices FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  AND equipment_id IS NOT NULL AND outcome = 'fail'
GROUP BY site
