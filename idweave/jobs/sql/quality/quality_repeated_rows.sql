WITH whole_rows AS (
    SELECT 'patients' AS source_table, ipp, to_json(t) AS whole_row FROM patients t
    UNION ALL SELECT 'identifiants_ipp', ipp, to_json(t) FROM identifiants_ipp t
    UNION ALL SELECT 'adresses', ipp, to_json(t) FROM adresses t
    UNION ALL SELECT 'opposition_recherche', ipp, to_json(t) FROM opposition_recherche t
),
per_id AS (
    SELECT source_table, ipp, count(*) AS n, count(DISTINCT whole_row) AS versions
    FROM whole_rows
    GROUP BY source_table, ipp
)
SELECT
    source_table,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
    coalesce(sum(n) FILTER (ipp IS NULL), 0)::BIGINT AS null_id_rows,
    count(ipp) AS distinct_ids,
    count(ipp) FILTER (versions > 1) AS ids_with_differing_rows,
    first(ipp ORDER BY n DESC, ipp) FILTER (ipp IS NOT NULL) AS top_ipp,
    coalesce(max(n) FILTER (ipp IS NOT NULL), 0) AS top_ipp_rows
FROM @query(source_columns) LEFT JOIN per_id USING (source_table)
GROUP BY source_table
