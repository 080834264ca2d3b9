SELECT
    b.ipp_canonique,
    CASE WHEN o.ipp_canonique IS NULL THEN 'no_answer' ELSE 'no_objection' END AS basis,
    gender_fhir,
    year(date_naissance_norm)::INT AS birth_year,
    date_deces_norm IS NOT NULL AS deceased
FROM @query(best_record) b
LEFT JOIN @query(current_opt_out) o ON o.ipp_canonique = b.ipp_canonique
WHERE b.ipp_canonique <> '999999999'
    AND (o.ipp_canonique IS NULL OR NOT o.opposition_recherche)
    AND b.ipp_canonique NOT IN (SELECT ipp_canonique FROM @query(hidden_objections))
