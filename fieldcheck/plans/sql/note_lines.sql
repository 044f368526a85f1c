-- Display line of every note.
SELECT note_id, '[' || strftime(created_date, '%Y-%m-%d %H:%M') || ']'
       || CASE WHEN created_by IS NOT NULL AND created_by <> '' THEN ' by ' || created_by ELSE '' END
       || ': ' || note_text AS line
FROM equipment_notes
