WITH shaped AS (
    SELECT
        *,
        @date(cell) AS parsed,
        CASE regexp_replace(cell, '[0-9]', '0', 'g')
            WHEN '0000-00-00' THEN 'yyyy-MM-dd'
            WHEN '00/00/0000' THEN 'dd/MM/yyyy'
            WHEN '00-00-0000' THEN 'dd-MM-yyyy'
            WHEN '0000/00/00' THEN 'yyyy/MM/dd'
        END AS shape
    FROM @query(source_cells)
    WHERE starts_with(column_name, 'date_')
)
SELECT
    source_table, column_name,
    CASE
        WHEN @is_blank(cell) THEN 'missing'
        WHEN shape IS NULL THEN 'other'
        WHEN parsed IS NULL THEN 'impossible'
        ELSE shape
    END AS layout,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_table, column_name) AS row_share,
    min(parsed) AS min_date,
    max(parsed) AS max_date
FROM shaped
GROUP BY source_table, column_name, layout
