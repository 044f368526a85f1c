-- Distinct tested dates per site and device over all history.
SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS tested_days
FROM sensor_tests WHERE equipment_id IS NOT NULL GROUP BY ALL
