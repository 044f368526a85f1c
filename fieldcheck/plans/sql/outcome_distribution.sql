-- Count and share of rows per site and raw outcome text; NULL is one group.
SELECT site, outcome, upper(substr(outcome, 1, 1)) || lower(substr(outcome, 2)) AS label,
       CAST(count(*) AS BIGINT) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM sensor_tests GROUP BY site, outcome
