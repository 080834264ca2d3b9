SELECT
    ipp_canonique, line_key, postal_code,
    count(*) AS row_count,
    count(DISTINCT ligne_adresse) AS spellings,
    min(first_day) AS first_start,
    bool_or(is_open) AS is_open
FROM (
    SELECT *, @street_key(ligne_adresse) AS line_key, @postcode_key(code_postal) AS postal_code
    FROM @query(resolved_addresses)
)
WHERE ipp_canonique IS NOT NULL AND line_key NOT IN ('', 'NULL')
GROUP BY ipp_canonique, line_key, postal_code
