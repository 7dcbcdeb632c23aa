-- A streamed promotion leaves the same target as a batch one.
SELECT * FROM {{promote_leads}}
