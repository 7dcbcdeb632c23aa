-- Staged cells that hold U+0000, per text column and in total.
SELECT
    count(*) FILTER (contains(resolution_number, chr(0))) AS resolution_number_bad,
    count(*) FILTER (contains(status, chr(0))) AS status_bad,
    count(*) FILTER (contains(sector, chr(0))) AS sector_bad,
    count(*) FILTER (contains(project, chr(0))) AS project_bad,
    count(*) FILTER (contains(project_value, chr(0))) AS project_value_bad,
    count(*) FILTER (contains(timeline, chr(0))) AS timeline_bad,
    count(*) FILTER (contains(stakeholders, chr(0))) AS stakeholders_bad,
    count(*) FILTER (contains(associated_companies, chr(0))) AS associated_companies_bad,
    count(*) FILTER (contains(other_notes, chr(0))) AS other_notes_bad,
    count(*) FILTER (contains(title, chr(0))) AS title_bad,
    count(*) FILTER (contains(status_standardized, chr(0))) AS status_standardized_bad,
    count(*) FILTER (contains(pdf_url, chr(0))) AS pdf_url_bad,
    count(*) FILTER (contains(source_timestamp, chr(0))) AS source_timestamp_bad,
    count(*) FILTER (contains(agency_id, chr(0))) AS agency_id_bad,
    count(*) FILTER (contains(agency_name, chr(0))) AS agency_name_bad,
    count(*) FILTER (contains(link, chr(0))) AS link_bad,
    count(*) FILTER (contains(uuid, chr(0))) AS uuid_bad,
    coalesce(sum(cells), 0)::BIGINT AS dirty_cells,
    count(*) FILTER (cells > 0) AS dirty_rows
FROM {{staging_with_dirty_cells}}
