SELECT
    ipp_canonique, field_name,
    count(DISTINCT cell) FILTER (
        NOT @is_blank(cell) AND (field_name, cell) <> ('gender_fhir', 'unknown')
    ) AS distinct_values,
    min(cell) FILTER (place = 1) AS kept_value
FROM (
    SELECT ipp_canonique, place, COLUMNS('_norm$|^gender_fhir$')::VARCHAR
    FROM @query(ranked_patients)
    WHERE ipp_canonique IS NOT NULL
)
UNPIVOT (cell FOR field_name IN (
    nom_naissance_norm, prenoms_norm, date_naissance_norm, gender_fhir, date_deces_norm
))
GROUP BY ipp_canonique, field_name
HAVING distinct_values > 1
