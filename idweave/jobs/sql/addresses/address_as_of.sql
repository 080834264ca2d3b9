SELECT ipp_canonique, as_of, adresse_json
FROM @query(resolved_addresses)
JOIN (SELECT make_date(range, 12, 31) AS as_of FROM range(2020, 2025))
    ON first_day <= as_of AND (is_open OR last_day >= as_of)
WHERE ipp_canonique IN (SELECT ipp_canonique FROM @query(best_record))
QUALIFY row_number() OVER (
    PARTITION BY ipp_canonique, as_of ORDER BY first_day DESC, adresse_json DESC
) = 1
