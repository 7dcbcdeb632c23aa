-- The staged leads, with URLs that narrowly miss a document replaced by its path.
SELECT staging_leads.* REPLACE (coalesce(suggested_path, pdf_url) AS pdf_url)
FROM staging_leads LEFT JOIN {{unmatched_lead_reasons}} USING (pdf_url)
