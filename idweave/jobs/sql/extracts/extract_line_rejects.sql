SELECT
    file_id, line_no, extract_name,
    CASE
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
    END AS reason,
    line_text
FROM @query(file_lines)
WHERE reason IS NOT NULL AND (is_header OR header IS NOT NULL)
