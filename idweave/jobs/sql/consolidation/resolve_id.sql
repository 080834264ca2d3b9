SELECT ipp, ipp_canonique, statut_nettoye, nom_naissance, prenoms, date_naissance, sexe
FROM @query(resolved_patients)
