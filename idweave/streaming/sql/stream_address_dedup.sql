SELECT DISTINCT
    ipp,
    @filled(a.ligne_adresse) AS ligne_adresse,
    @filled(a.code_postal) AS code_postal,
    @filled(a.ville) AS ville,
    @filled(a.pays) AS pays,
    @filled(a.type_adresse) AS type_adresse,
    @date(a.date_debut) AS date_debut,
    @date(a.date_fin) AS date_fin,
    @is_blank(a.date_fin) AS is_open
FROM adresses a
