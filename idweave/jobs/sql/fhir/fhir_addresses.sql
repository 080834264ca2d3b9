WITH history AS (
    SELECT DISTINCT
        ipp_canonique,
        CASE WHEN is_open THEN 'home' ELSE 'old' END AS address_use,
        @filled(ligne_adresse) AS address_line,
        @filled(code_postal) AS postal_code,
        @filled(ville) AS city,
        @filled(pays) AS country,
        first_day AS period_start,
        CASE WHEN last_day < first_day THEN NULL ELSE last_day END AS period_end
    FROM @query(resolved_addresses)
    WHERE ipp_canonique IN (SELECT ipp_canonique FROM @query(best_record))
        AND coalesce(address_line, postal_code, city, country) IS NOT NULL
)
SELECT
    ipp_canonique,
    row_number() OVER (
        PARTITION BY ipp_canonique
        ORDER BY
            address_use, period_start DESC, period_end, address_line, postal_code, city, country
    ) AS address_no,
    * EXCLUDE (ipp_canonique)
FROM history
