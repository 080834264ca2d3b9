WITH
records AS (SELECT file_id, count(*) AS n FROM @query(extract_scan) GROUP BY file_id),
faults AS (SELECT file_id, count(*) AS n FROM @query(extract_line_rejects) GROUP BY file_id)
SELECT
    extracted_at::DATE AS extract_day, site, extract_name,
    count(*) AS file_count,
    count(*) FILTER (received_at > extracted_at + INTERVAL 1 HOUR) AS late_files,
    sum(octet_length(content))::BIGINT AS byte_count,
    coalesce(sum(records.n), 0)::BIGINT AS record_count,
    coalesce(sum(faults.n), 0)::BIGINT AS faulty_lines
FROM extract_files LEFT JOIN records USING (file_id) LEFT JOIN faults USING (file_id)
GROUP BY extract_day, site, extract_name
