SELECT
    ipp_canonique, ipp, nom_naissance_norm, prenoms_norm, date_naissance_norm, gender_fhir,
    date_deces_norm, nom_usuel, prenoms
FROM @query(ranked_patients)
WHERE place = 1
