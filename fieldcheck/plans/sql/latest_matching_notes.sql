-- For each delete request, the newest stored note with the same site, device and exact text.
SELECT r.request_id, arg_max(n.note_id, (n.created_date, n.note_id)) AS note_id, max(n.created_date) AS created_date
FROM note_requests r JOIN equipment_notes n
  ON n.site = r.site AND n.equipment_id = r.equipment_id AND n.note_text = r.note_text
WHERE r.action = 'delete'
GROUP BY r.request_id
