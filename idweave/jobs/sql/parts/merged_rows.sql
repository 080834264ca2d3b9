-- The rows of each table and id that its newest extraction states.
SELECT *
FROM @query(stated_rows)
QUALIFY rank() OVER (PARTITION BY source_table, ipp ORDER BY extracted_at DESC, file_id DESC) = 1
