WITH traits AS (
    SELECT
        ipp,
        list(DISTINCT nom_naissance_norm) FILTER (NOT @is_blank(nom_naissance_norm)) AS surnames,
        list(DISTINCT date_naissance_norm) FILTER (date_naissance_norm IS NOT NULL) AS births,
        list(DISTINCT gender_fhir) FILTER (gender_fhir <> 'unknown') AS genders
    FROM @query(cleaned_patients)
    GROUP BY ipp
)
SELECT DISTINCT
    ipp_source, ipp_canonique,
    coalesce(NOT list_has_any(a.surnames, b.surnames), false) AS surname_conflict,
    coalesce(NOT list_has_any(a.births, b.births), false) AS birth_conflict,
    coalesce(NOT list_has_any(a.genders, b.genders), false) AS gender_conflict
FROM @query(id_mapping)
JOIN traits a ON a.ipp = ipp_source
JOIN traits b ON b.ipp = ipp_canonique
WHERE surname_conflict OR birth_conflict OR gender_conflict
