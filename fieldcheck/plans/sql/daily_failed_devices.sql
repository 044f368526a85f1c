-- Devices with a failed day per site and date in the quarter.
SELECT site, CAST(time_tested AS DATE) AS test_date, CAST(count(DISTINCT equipment_id) AS BIGINT) AS failed_devices
FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  AND equipment_id IS NOT NULL AND outcome = 'fail'
GROUP BY ALL
