-- Raw rows per device, date and half-hour of the month, labelled by the half-hour start.
SELECT site, equipment_id, CAST(time_tested AS DATE) AS test_date,
       lpad(CAST(hour(time_tested) AS VARCHAR), 2, '0') || ':' || CASE WHEN minute(time_tested) < 30 THEN '00' ELSE '30' END AS interval,
       CAST(count(*) AS BIGINT) AS test_count
FROM sensor_tests
WHERE equipment_id IS NOT NULL AND CAST(time_tested AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
GROUP BY ALL
