SELECT
    ipp_canonique, opposition_recherche, opposition_recherche_raw, date_recueil_opposition,
    count(*) OVER (PARTITION BY ipp_canonique) AS answers_seen
FROM @query(ranked_answers)
QUALIFY place = 1
