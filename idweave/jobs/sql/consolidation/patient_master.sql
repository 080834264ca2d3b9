SELECT
    b.ipp_canonique, b.nom_naissance_norm, b.prenoms_norm, b.date_naissance_norm, b.gender_fhir,
    a.adresse_json, o.opposition_recherche, o.opposition_recherche_raw, o.date_recueil_opposition,
    @patient_json(b) AS patient_fhir_json
FROM @query(best_record) b
LEFT JOIN @query(current_address) a ON a.ipp_canonique = b.ipp_canonique
LEFT JOIN @query(current_opt_out) o ON o.ipp_canonique = b.ipp_canonique
