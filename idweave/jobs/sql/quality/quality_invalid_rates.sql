WITH checked AS (
    SELECT
        source_table, column_name,
        CASE
            WHEN column_name IN ('ipp', 'ipp_principal') THEN regexp_full_match(cell, '[0-9]{9}')
            WHEN starts_with(column_name, 'date_') THEN @date(cell) IS NOT NULL
            WHEN column_name = 'sexe' THEN @gender(cell) IS NOT NULL
            WHEN column_name = 'statut' THEN @status(cell) IN ('ACTIF', 'DEPRECIE')
            WHEN column_name = 'opposition' THEN @objects(cell) IS NOT NULL
            WHEN column_name = 'prenoms'
                THEN coalesce(list_has_all(['VARCHAR'], @json_item_types(cell)), false)
            WHEN column_name = 'code_postal' AND @capitals(country) = 'FRANCE'
                THEN regexp_full_match(cell, '[0-9]{5}')
        END AS is_valid
    FROM @query(source_cells)
    WHERE NOT @is_blank(cell)
)
SELECT
    source_table, column_name,
    count(is_valid) AS checked_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    invalid_rows / nullif(checked_rows, 0) AS invalid_rate
FROM (SELECT source_table, unnest(column_names) AS column_name FROM @query(source_columns))
LEFT JOIN checked USING (source_table, column_name)
WHERE column_name NOT IN (
    'nom_naissance', 'nom_usuel', 'ligne_adresse', 'ville', 'pays', 'type_adresse'
)
GROUP BY source_table, column_name
