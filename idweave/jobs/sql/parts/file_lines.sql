-- Every line that holds more than spaces, with its fields, null if its quoting is broken.
WITH numbered AS (
    SELECT
        file_id, extract_name, extracted_at,
        unnest(all_lines) AS line_text, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(text, '\r\n|\n|\r') AS all_lines FROM @query(file_texts))
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            )
        END AS fields
    FROM numbered
    WHERE trim(line_text, ' ') <> ''
)
SELECT
    *,
    row_number() OVER in_file = 1 AS is_header,
    first_value(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
