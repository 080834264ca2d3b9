-- The open address that each canonical id keeps.
SELECT *
FROM @query(resolved_addresses)
WHERE is_open
QUALIFY row_number() OVER (
    PARTITION BY ipp_canonique ORDER BY first_day DESC, adresse_json DESC, ipp
) = 1
