-- Product-limit estimate of the share of devices free of failure, by days since their first test.
WITH w AS (
  SELECT site, equipment_id, min(CAST(time_tested AS DATE)) AS a, max(CAST(time_tested AS DATE)) AS z,
         min(CAST(time_tested AS DATE)) FILTER (outcome = 'fail') AS f
  FROM sensor_tests WHERE equipment_id IS NOT NULL AND site IN (SELECT site FROM site_registry) GROUP BY ALL
), l AS (
  SELECT site, coalesce(f, z) - a AS day, f IS NOT NULL AS failed FROM w
), d AS (
  SELECT e.site, e.day, count(*) AS at_risk, count(*) FILTER (l.failed AND l.day = e.day) AS failures
  FROM (SELECT DISTINCT site, day FROM l WHERE failed) e JOIN l ON l.site = e.site AND l.day >= e.day GROUP BY ALL
)
SELECT site, day, at_risk, failures, product(1 - failures / at_risk) OVER (PARTITION BY site ORDER BY day) AS surviving FROM d
