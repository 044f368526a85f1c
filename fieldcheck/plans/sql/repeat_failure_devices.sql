-- Devices failing on at least three dates in the quarter, with first and last failed date.
SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS failed_days,
       min(CAST(time_tested AS DATE)) AS first_fail_date, max(CAST(time_tested AS DATE)) AS last_fail_date
FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  AND equipment_id IS NOT NULL AND outcome = 'fail'
GROUP BY ALL HAVING count(DISTINCT CAST(time_tested AS DATE)) >= 3
