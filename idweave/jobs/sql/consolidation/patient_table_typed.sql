SELECT
    ipp_canonique,
    @filled(b.nom_naissance_norm) AS nom_naissance_norm,
    @filled(b.prenoms_norm) AS prenoms_norm,
    date_naissance_norm, gender_fhir, date_deces_norm,
    @filled(a.ligne_adresse) AS ligne_adresse,
    @filled(a.code_postal) AS code_postal,
    @filled(a.ville) AS ville,
    @filled(a.pays) AS pays,
    a.first_day AS date_debut,
    o.opposition_recherche, o.date_recueil_opposition
FROM @query(best_record) b
LEFT JOIN @query(chosen_addresses) a USING (ipp_canonique)
LEFT JOIN @query(current_opt_out) o USING (ipp_canonique)
WHERE regexp_full_match(ipp_canonique, '[0-9]{9}')
