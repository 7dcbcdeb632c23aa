-- A resumed promotion leaves the same target as an unbroken one.
SELECT * FROM {{promote_leads}}
