SELECT ipp, nom_naissance_norm, prenoms_norm, date_naissance_norm, gender_fhir, date_deces_norm
FROM @query(cleaned_patients)
