SELECT ipp_canonique, ipp, opposition_recherche, opposition_recherche_raw, date_recueil_opposition
FROM @query(ranked_answers)
WHERE place = 1
