WITH daily AS (
    SELECT *
    FROM (
        SELECT
            coalesce(person, ipp) AS ipp_canonique, @date(date_debut) AS moved_on,
            @street_key(ligne_adresse) AS to_line, @postcode_key(code_postal) AS to_postal_code
        FROM (SELECT ipp, date_debut, ligne_adresse, code_postal FROM adresses)
        LEFT JOIN @query(persons) USING (ipp)
        WHERE NOT @is_void(ipp)
    )
    WHERE to_line NOT IN ('', 'NULL') AND to_postal_code IS NOT NULL AND moved_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ipp_canonique, moved_on ORDER BY to_line, to_postal_code
    ) = 1
)
SELECT
    ipp_canonique, moved_on,
    lag(to_line) OVER by_day AS from_line, lag(to_postal_code) OVER by_day AS from_postal_code,
    to_line, to_postal_code
FROM daily
WINDOW by_day AS (PARTITION BY ipp_canonique ORDER BY moved_on)
QUALIFY from_line <> to_line OR from_postal_code <> to_postal_code
