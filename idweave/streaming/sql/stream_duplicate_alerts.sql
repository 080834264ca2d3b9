WITH
known AS MATERIALIZED (SELECT * FROM @query(comparable_patients)),
unknown_rows AS MATERIALIZED (
    SELECT *
    FROM @query(delivered_rows)
    ANTI JOIN patients USING (ipp)
    ANTI JOIN identifiants_ipp USING (ipp)
    WHERE source_table = 'patients' AND is_faultless
),
newcomers AS (
    WITH patients AS (SELECT * FROM unknown_rows)
    SELECT *, split_part(prenoms_norm, ',', 1) AS first_given FROM @query(cleaned_patients)
)
SELECT ipp AS new_ipp, ipp_canonique AS known_ipp, min(file_id) AS first_file_id
FROM newcomers
JOIN known
    ON family_key = @letters(nom_naissance_norm)
    AND given_key = @letters(first_given)
    AND birth_date = date_naissance_norm
    AND ipp_canonique <> ipp
GROUP BY ipp, ipp_canonique
