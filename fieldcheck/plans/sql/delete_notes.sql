-- Notes surviving the delete requests: each request removes the newest remaining exact match.
WITH k AS (
  SELECT site, equipment_id, note_text, count(*) AS deletes FROM note_requests WHERE action = 'delete' GROUP BY ALL
), ranked AS (
  SELECT n.note_id, row_number() OVER (PARTITION BY n.site, n.equipment_id, n.note_text ORDER BY n.created_date DESC, n.note_id DESC) AS rk, k.deletes
  FROM equipment_notes n JOIN k USING (site, equipment_id, note_text)
)
SELECT * FROM equipment_notes WHERE note_id NOT IN (SELECT note_id FROM ranked WHERE rk <= deletes)
