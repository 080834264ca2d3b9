SELECT
    ipp, opposition,
    trim(opposition, ' ') AS opposition_recherche_raw,
    @folded(opposition) AS opposition_norm
FROM opposition_recherche
