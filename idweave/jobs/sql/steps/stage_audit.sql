SELECT
    p.ipp, coalesce(m.ipp_canonique, p.ipp) AS ipp_canonique, m.statut_nettoye,
    p.nom_naissance, p.prenoms, p.date_naissance, p.sexe, p.date_deces,
    coalesce(m.listings, 1) AS listings
FROM patients p
LEFT JOIN (SELECT *, count(*) AS listings FROM @query(id_mapping) GROUP BY ALL) m
    ON m.ipp_source = p.ipp
