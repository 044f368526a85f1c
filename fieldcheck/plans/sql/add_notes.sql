-- Add requests as notes: text and author stripped of surrounding white space, blank text rejected.
WITH a AS (
  SELECT request_id, site, equipment_id,
         regexp_replace(note_text, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t,
         regexp_replace(author, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS by_whom,
         date_trunc('second', requested_at) AS created_date
  FROM note_requests WHERE action = 'add'
)
SELECT request_id, site, equipment_id, t AS note_text, created_date, nullif(by_whom, '') AS created_by FROM a WHERE t <> ''
