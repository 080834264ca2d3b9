SELECT
    ipp_canonique AS patient_id, nom_naissance_norm AS family_name, prenoms_norm AS given_name,
    gender_fhir AS gender, date_naissance_norm AS birth_date, date_deces_norm AS death_date
FROM @query(best_record)
WHERE ipp_canonique IS NOT NULL
