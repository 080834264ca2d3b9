SELECT
    source_table, column_name,
    cell AS raw_value,
    count(*) AS count_estimate,
    sum(count(*)) OVER (PARTITION BY source_table, column_name)::BIGINT AS column_rows
FROM @query(source_cells)
WHERE cell IS NOT NULL
    AND source_table <> 'identifiants_ipp'
    AND column_name IN ('ipp', 'nom_naissance', 'date_naissance', 'code_postal')
GROUP BY source_table, column_name, cell
QUALIFY count_estimate * 1000 >= column_rows
