-- Every record with its values by column name.
SELECT
    file_id, line_no, extract_name, extracted_at, header,
    len(fields) = len(header) AS is_faultless,
    fields[list_position(header, 'ipp')] AS ipp,
    map_from_entries(list_filter(
        list_transform(header, lambda name, i: {
            'key': name, 'value': CASE WHEN list_position(header, name) = i THEN fields[i] END
        }),
        lambda entry: entry.key <> 'ipp' AND entry.value IS NOT NULL
    )) AS cells
FROM @query(file_lines)
WHERE NOT is_header AND header IS NOT NULL AND fields IS NOT NULL
