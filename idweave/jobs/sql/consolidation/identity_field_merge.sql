WITH known AS (
    SELECT
        ipp_canonique, place,
        @filled(nom_naissance_norm) AS family, @filled(prenoms_norm) AS given,
        date_naissance_norm AS born, nullif(gender_fhir, 'unknown') AS gender,
        date_deces_norm AS died
    FROM @query(ranked_patients)
    WHERE ipp_canonique IS NOT NULL
)
SELECT
    ipp_canonique,
    arg_min(family, place) AS nom_naissance_norm,
    arg_min(given, place) AS prenoms_norm,
    arg_min(born, place) AS date_naissance_norm,
    coalesce(arg_min(gender, place), 'unknown') AS gender_fhir,
    arg_min(died, place) AS date_deces_norm,
    list_filter([
        CASE WHEN min(place) FILTER (family IS NOT NULL) > 1 THEN 'nom_naissance_norm' END,
        CASE WHEN min(place) FILTER (given IS NOT NULL) > 1 THEN 'prenoms_norm' END,
        CASE WHEN min(place) FILTER (born IS NOT NULL) > 1 THEN 'date_naissance_norm' END,
        CASE WHEN min(place) FILTER (gender IS NOT NULL) > 1 THEN 'gender_fhir' END,
        CASE WHEN min(place) FILTER (died IS NOT NULL) > 1 THEN 'date_deces_norm' END
    ], lambda name: name IS NOT NULL) AS filled_fields
FROM known
GROUP BY ipp_canonique
