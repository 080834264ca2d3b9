SELECT
    d.source_table, d.column_name,
    count(c.column_name) AS total_rows,
    total_rows - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS empty_rows,
    count(*) FILTER (@capitals(cell) = 'NULL') AS null_word_rows,
    (null_rows + empty_rows + null_word_rows) / nullif(total_rows, 0) AS missing_rate
FROM (SELECT source_table, unnest(column_names) AS column_name FROM @query(source_columns)) d
LEFT JOIN @query(source_cells) c USING (source_table, column_name)
GROUP BY d.source_table, d.column_name
