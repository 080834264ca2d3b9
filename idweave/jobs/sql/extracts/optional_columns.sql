WITH patients AS (SELECT * FROM @query(delivered_rows) WHERE source_table = 'patients')
SELECT
    file_id, line_no, ipp, nom_naissance_norm, prenoms_norm, date_naissance_norm, gender_fhir,
    date_deces_norm,
    list_filter(
        ['nom_naissance', 'prenoms', 'date_naissance', 'sexe', 'date_deces'],
        lambda name: NOT list_contains(header, name)
    ) AS absent_columns
FROM @query(cleaned_patients)
