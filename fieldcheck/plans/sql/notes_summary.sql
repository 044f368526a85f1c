-- Per site and device: note count and latest note time, numbered newest first.
WITH a AS (SELECT site, equipment_id, CAST(count(*) AS BIGINT) AS note_count, max(created_date) AS last_note FROM equipment_notes GROUP BY ALL)
SELECT site, equipment_id, note_count, last_note, coalesce(strftime(last_note, '%Y-%m-%d %H:%M'), 'N/A') AS last_note_text,
       CAST(row_number() OVER (PARTITION BY site ORDER BY last_note DESC, equipment_id) AS INTEGER) AS position
FROM a
