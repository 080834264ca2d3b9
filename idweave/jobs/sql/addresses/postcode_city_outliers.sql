WITH towns AS (
    SELECT trim(code_postal, ' ') AS postal_code, @letters(ville) AS city_key, count(*) AS row_count
    FROM adresses
    WHERE @capitals(pays) = 'FRANCE'
        AND regexp_full_match(postal_code, '[0-9]{5}')
        AND city_key NOT IN ('', 'NULL')
    GROUP BY ALL
)
SELECT
    *,
    sum(row_count) OVER (PARTITION BY postal_code)::BIGINT AS postcode_rows,
    first_value(city_key) OVER (PARTITION BY postal_code ORDER BY row_count DESC, city_key)
        AS usual_city_key
FROM towns
QUALIFY city_key <> usual_city_key AND row_count * 10 < postcode_rows
