SELECT
    ipp,
    @filled(a.ligne_adresse) AS ligne_adresse,
    @filled(a.code_postal) AS code_postal,
    @filled(a.ville) AS ville,
    @filled(a.pays) AS pays,
    @filled(a.type_adresse) AS type_adresse,
    @filled(a.date_debut) AS date_debut,
    @filled(a.date_fin) AS date_fin
FROM adresses a
