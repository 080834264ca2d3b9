-- Every patient row with its cleaned fields.
SELECT
    *,
    @capitals(nom_naissance) AS nom_naissance_norm,
    trim(regexp_replace(prenoms, '[\[\]"]', '', 'g'), ' ') AS prenoms_norm,
    @date(date_naissance) AS date_naissance_norm,
    coalesce(@gender(sexe), 'unknown') AS gender_fhir,
    @date(date_deces) AS date_deces_norm
FROM patients
