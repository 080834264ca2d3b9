SELECT ipp, sexe, gender_fhir FROM @query(cleaned_patients)
