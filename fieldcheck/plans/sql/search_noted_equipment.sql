-- Literal case-insensitive search for 'gd-0' over each site's noted devices, with shown and total counts.
WITH a AS (
  SELECT site, equipment_id, CAST(count(*) AS BIGINT) AS note_count, max(created_date) AS last_note,
         contains(lower(equipment_id), 'gd-0') AS hit
  FROM equipment_notes GROUP BY site, equipment_id
), c AS (SELECT site, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS shown, CAST(count(*) AS BIGINT) AS total FROM a GROUP BY site)
SELECT a.site, a.equipment_id, a.note_count, a.last_note, c.shown, c.total FROM a JOIN c USING (site) WHERE a.hit
