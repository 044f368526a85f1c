-- Per site and device, distinct dates in the quarter with a row that is exactly 'fail'.
SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS failed_days
FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  AND equipment_id IS NOT NULL AND outcome = 'fail'
GROUP BY ALL
