SELECT file_id, line_no, extract_name, ipp, to_json(cells)::VARCHAR AS record_json
FROM @query(file_records)
