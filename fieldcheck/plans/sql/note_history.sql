-- Notes of the pooled spare device at the default site, newest first.
SELECT CAST(row_number() OVER (ORDER BY created_date DESC, note_id DESC) AS INTEGER) AS position,
       note_id, note_text, created_date, created_by
FROM equipment_notes WHERE site = 'Kestrel Deep' AND equipment_id = 'SPARE-POOL'
