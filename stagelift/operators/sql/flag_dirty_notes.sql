-- Whether each staged lead's notes hold U+0000.
SELECT uuid, contains(other_notes, chr(0)) AS has_nul FROM staging_leads
