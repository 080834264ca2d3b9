-- The research cohort with each identity merged field by field.
SELECT
    ipp_canonique, basis, m.gender_fhir,
    year(date_naissance_norm)::INT AS birth_year,
    date_deces_norm IS NOT NULL AS deceased
FROM @query(research_cohort) JOIN @query(identity_field_merge) m USING (ipp_canonique)
