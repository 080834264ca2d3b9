-- A statement over the four source tables once all delivered files are applied.
WITH merged AS MATERIALIZED (
    SELECT * EXCLUDE (file_id, line_no, extracted_at, header, is_faultless) FROM @query(merged_rows)
)
SELECT * FROM (
    WITH
    patients AS (SELECT * FROM merged WHERE source_table = 'patients'),
    identifiants_ipp AS (SELECT * FROM merged WHERE source_table = 'identifiants_ipp'),
    adresses AS (SELECT * FROM merged WHERE source_table = 'adresses'),
    opposition_recherche AS (SELECT * FROM merged WHERE source_table = 'opposition_recherche')
    SELECT * FROM $statement
)
