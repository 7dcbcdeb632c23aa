-- Stakeholders and notes without U+0000.
SELECT
    uuid,
    replace(stakeholders, chr(0), '') AS stakeholders,
    replace(other_notes, chr(0), '') AS other_notes
FROM staging_leads
