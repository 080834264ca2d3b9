SELECT ipp, prenoms, prenoms_norm FROM @query(cleaned_patients)
