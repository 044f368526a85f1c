-- Dates in the quarter on which any registered site has a failing row.
SELECT DISTINCT CAST(time_tested AS DATE) AS test_date FROM sensor_tests
WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
  AND equipment_id IS NOT NULL AND outcome = 'fail' AND site IN (SELECT site FROM site_registry)
