SELECT ipp, date_naissance, date_deces, date_naissance_norm, date_deces_norm
FROM @query(cleaned_patients)
