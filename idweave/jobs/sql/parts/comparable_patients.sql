-- The persons who have a surname, a first given name and a real birth date.
SELECT
    ipp_canonique, gender_fhir,
    @letters(nom_naissance_norm) AS family_key,
    @letters(first_given) AS given_key,
    date_naissance_norm AS birth_date
FROM (SELECT *, split_part(prenoms_norm, ',', 1) AS first_given FROM @query(best_record))
WHERE ipp_canonique <> '999999999'
    AND family_key NOT IN ('', 'NULL')
    AND given_key NOT IN ('', 'NULL')
    AND birth_date <> DATE '1900-01-01'
