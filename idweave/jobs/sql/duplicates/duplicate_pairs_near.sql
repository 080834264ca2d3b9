WITH
people AS (
    SELECT *, ipp_canonique AS id, replace(birth_date::VARCHAR, '-', '') AS digits
    FROM @query(comparable_patients)
),
two_equal AS (
    SELECT a.id AS ipp_a, b.id AS ipp_b, 'family' AS trait, a.family_key AS x, b.family_key AS y
    FROM people a JOIN people b USING (given_key, digits)
    UNION ALL
    SELECT a.id, b.id, 'given', a.given_key, b.given_key
    FROM people a JOIN people b USING (family_key, digits)
    UNION ALL
    SELECT a.id, b.id, 'birth_date', a.digits, b.digits
    FROM people a JOIN people b USING (family_key, given_key)
),
-- DuckDB counts edits in bytes, so the letters of each pair are renamed to one byte each.
renamed AS (
    SELECT
        *,
        array_to_string(list_distinct(regexp_extract_all(x || y, '.')), '') AS letters,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS single_bytes
    FROM two_equal
    WHERE ipp_a < ipp_b
)
SELECT DISTINCT ipp_a, ipp_b, if(x = y, 'none', trait) AS differs_in
FROM renamed
WHERE CASE
    WHEN trait = 'birth_date' THEN hamming(x, y) <= 1 OR x = y[1:4] || y[7:8] || y[5:6]
    ELSE levenshtein(translate(x, letters, single_bytes), translate(y, letters, single_bytes)) <= 2
END
