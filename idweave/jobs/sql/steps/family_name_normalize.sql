SELECT ipp, nom_naissance, nom_naissance_norm FROM @query(cleaned_patients)
