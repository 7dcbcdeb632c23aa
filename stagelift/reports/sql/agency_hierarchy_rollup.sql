-- Leads of each agency together with all agencies below it.
WITH RECURSIVE family(head, member) AS (
    SELECT agency_id, agency_id FROM agencies
    UNION
    SELECT head, agency_id FROM family JOIN agencies ON parent_agency_id = member
),
staged AS (SELECT agency_id AS member, count(*) AS n FROM {{repair_nul_characters}} GROUP BY ALL),
loaded AS (SELECT agency_id AS member, count(*) AS n FROM {{cleaned_target}} GROUP BY ALL)
SELECT
    head AS agency_id,
    count(*) AS family_size,
    coalesce(sum(staged.n), 0)::BIGINT AS staged_leads,
    coalesce(sum(loaded.n), 0)::BIGINT AS loaded_leads
FROM family LEFT JOIN staged USING (member) LEFT JOIN loaded USING (member)
GROUP BY head
