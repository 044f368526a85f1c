-- Failed-day rows with the device's note count and newest note at the same site.
WITH f AS (
  SELECT site, equipment_id, CAST(count(DISTINCT CAST(time_tested AS DATE)) AS BIGINT) AS failed_days
  FROM sensor_tests
  WHERE CAST(time_tested AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-05-31'
    AND equipment_id IS NOT NULL AND outcome = 'fail'
  GROUP BY ALL
), n AS (
  SELECT site, equipment_id, count(*) AS note_count, arg_max(note_text, (created_date, note_id)) AS latest_note
  FROM equipment_notes GROUP BY ALL
)
SELECT f.site, f.equipment_id, f.failed_days, CAST(coalesce(n.note_count, 0) AS BIGINT) AS note_count, n.latest_note
FROM f LEFT JOIN n ON n.site = f.site AND n.equipment_id = f.equipment_id
