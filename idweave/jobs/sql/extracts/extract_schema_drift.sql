WITH headers AS (
    SELECT
        f.file_id, f.extract_name, header,
        coalesce(column_names, []) AS expected,
        coalesce(list_filter(
            header, lambda name, i: name IS NOT NULL AND list_position(header, name) = i
        ), []) AS found
    FROM extract_files f
    LEFT JOIN (SELECT file_id, header FROM @query(file_lines) WHERE is_header) USING (file_id)
    LEFT JOIN @query(source_columns) ON source_table = f.extract_name
),
drift AS (
    SELECT
        *,
        [name FOR name IN expected IF name NOT IN found] AS missing_columns,
        [name FOR name IN found IF name NOT IN expected] AS extra_columns,
        [name FOR name IN expected IF name IN found] <> [name FOR name IN found IF name IN expected]
            AS reordered
    FROM headers
)
SELECT
    file_id, extract_name, missing_columns, extra_columns, reordered,
    CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN 'ipp' NOT IN found THEN 'no_id'
        WHEN len(missing_columns) + len(extra_columns) > 0 OR reordered THEN 'drifted'
        ELSE 'ok'
    END AS verdict
FROM drift
