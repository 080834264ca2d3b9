WITH resolved AS (
    SELECT 'patients' AS source_table, ipp_canonique, true AS is_open
    FROM @query(resolved_patients)
    UNION ALL SELECT 'adresses', ipp_canonique, is_open FROM @query(resolved_addresses)
    UNION ALL SELECT 'opposition_recherche', ipp_canonique, true FROM @query(ranked_answers)
),
fates AS (
    SELECT
        source_table,
        CASE
            WHEN NOT is_open THEN 'closed'
            WHEN row_number() OVER (PARTITION BY source_table, ipp_canonique, is_open) > 1
                THEN 'superseded'
            WHEN source_table = 'patients' THEN 'published'
            WHEN ipp_canonique IN (SELECT ipp_canonique FROM @query(best_record)) THEN 'published'
            ELSE 'unattached'
        END AS fate
    FROM resolved
),
inputs AS (
    SELECT 'patients' AS source_table, count(*) AS input_rows FROM patients
    UNION ALL SELECT 'adresses', count(*) FROM adresses
    UNION ALL SELECT 'opposition_recherche', count(*) FROM opposition_recherche
)
SELECT
    source_table, input_rows,
    count(fate) AS resolved_rows,
    count(*) FILTER (fate = 'closed') AS closed_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'unattached') AS unattached_rows,
    count(*) FILTER (fate = 'published') AS published_rows
FROM inputs LEFT JOIN fates USING (source_table)
GROUP BY source_table, input_rows
