-- The complete resources and redirects of patients merged field by field, if an API accepts them.
-- The only errors that these resources can have are a malformed id and a string of white space.
WITH
raw_names AS (
    SELECT
        ipp_canonique,
        arg_min(nom_usuel, place) FILTER (NOT @is_blank(nom_usuel)) AS nom_usuel,
        arg_min(prenoms, place) FILTER (NOT @is_blank(prenoms_norm)) AS prenoms
    FROM @query(ranked_patients)
    GROUP BY ipp_canonique
),
one_row_each AS MATERIALIZED (
    SELECT
        ipp_canonique AS ipp, nom_naissance_norm AS nom_naissance, nom_usuel, prenoms,
        date_naissance_norm::VARCHAR AS date_naissance, gender_fhir AS sexe,
        date_deces_norm::VARCHAR AS date_deces, NULL::VARCHAR AS date_fin_validite
    FROM @query(identity_field_merge) JOIN raw_names USING (ipp_canonique)
),
live AS MATERIALIZED (
    SELECT ipp_canonique AS ipp, NULL::VARCHAR AS replaced_by, resource_json
    FROM (WITH patients AS (SELECT * FROM one_row_each) SELECT * FROM @query(fhir_patient_full))
    WHERE regexp_full_match(ipp, '[A-Za-z0-9.-]{1,64}')
        AND NOT regexp_matches(resource_json, '[:,\[]"( |\\[tnfr]|\\u000[Bb])*"')
)
SELECT * FROM live
UNION ALL
SELECT * FROM @query(fhir_replaced_patients)
WHERE regexp_full_match(ipp, '[A-Za-z0-9.-]{1,64}') AND replaced_by IN (SELECT ipp FROM live)
