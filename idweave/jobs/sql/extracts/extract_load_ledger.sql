WITH copies AS (
    SELECT
        file_id,
        first_value(file_id) OVER (
            PARTITION BY batch_id, extract_name, content ORDER BY received_at, file_id
        ) AS first_file_id
    FROM extract_files
),
counts AS (SELECT file_id, count(*) AS records FROM @query(file_records) GROUP BY file_id)
SELECT
    file_id,
    CASE WHEN file_id <> first_file_id THEN 'resent' WHEN records > 0 THEN 'loaded' ELSE 'empty' END
        AS outcome,
    first_file_id,
    CASE WHEN outcome = 'loaded' THEN records ELSE 0 END AS records_loaded
FROM copies LEFT JOIN counts USING (file_id)
