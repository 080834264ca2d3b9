SELECT source_table, column_name, row_ipp AS ipp, original, repaired, passes
FROM @query(source_cells) JOIN @query(repairs) ON original = cell
