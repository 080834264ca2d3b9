-- Every distinct garbled value with its repair.
WITH RECURSIVE readings(original, repaired, passes) AS (
    SELECT DISTINCT cell, cell, 0 FROM @query(source_cells) WHERE strlen(cell) > length(cell)
    UNION ALL
    SELECT original, reread, passes + 1
    FROM (
        SELECT *, try(decode(unhex(array_to_string(bytes, '')))) AS reread
        FROM (
            SELECT readings.*, list_transform(
                regexp_extract_all(repaired, '(?s).'),
                lambda c: printf('%02x', list_position(characters, nullif(c, chr(65533))) - 1)
            ) AS bytes
            FROM readings, @query(windows_1252)
        )
    )
    WHERE list_count(bytes) = len(bytes) AND reread <> repaired
)
SELECT *
FROM readings
WHERE passes > 0
QUALIFY passes = max(passes) OVER (PARTITION BY original)
