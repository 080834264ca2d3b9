SELECT
    ipp, date_naissance, date_deces,
    date_naissance_norm::VARCHAR AS date_naissance_iso,
    date_deces_norm::VARCHAR AS date_deces_iso
FROM @query(cleaned_patients)
