WITH ids AS (
    SELECT source_table, cell AS ipp, count(*) AS row_count
    FROM @query(source_cells)
    WHERE column_name = 'ipp' AND cell IS NOT NULL
    GROUP BY source_table, cell
)
SELECT
    source_table, ids.ipp,
    if(source_table = 'patients', 'not_registered', 'no_patient') AS reason,
    row_count
FROM ids
LEFT JOIN @query(id_mapping) m ON m.ipp_source = ids.ipp
LEFT JOIN @query(best_record) b ON b.ipp_canonique = coalesce(m.ipp_canonique, ids.ipp)
GROUP BY source_table, ids.ipp, row_count
HAVING if(source_table = 'patients', count(m.ipp_source), count(b.ipp_canonique)) = 0
