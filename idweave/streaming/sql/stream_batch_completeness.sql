WITH arrivals AS (
    SELECT
        batch_id, extract_name, count(*) AS files, min(received_at) AS first_arrival,
        ['patients', 'identifiants_ipp', 'adresses', 'opposition_recherche'] AS required
    FROM extract_files
    GROUP BY batch_id, extract_name
),
batches AS (
    SELECT
        batch_id, required, sum(files)::BIGINT AS file_count, list(extract_name) AS arrived,
        max(first_arrival) FILTER (extract_name IN required) AS last_arrival
    FROM arrivals
    GROUP BY batch_id, required
)
SELECT
    batch_id, file_count,
    [name FOR name IN required IF name NOT IN arrived] AS missing_extracts,
    CASE WHEN list_has_all(arrived, required) THEN last_arrival END AS completed_at
FROM batches
