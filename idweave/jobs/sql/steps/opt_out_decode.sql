SELECT
    ipp,
    @objects(opposition) AS opposition_recherche,
    trim(opposition, ' ') AS opposition_recherche_raw,
    @date(date_recueil) AS date_recueil_opposition
FROM opposition_recherche
