-- Distinct devices with notes, per site.
SELECT DISTINCT site, equipment_id FROM equipment_notes
