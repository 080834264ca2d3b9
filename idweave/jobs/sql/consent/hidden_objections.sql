SELECT
    ipp_canonique,
    winner.opposition_recherche AS current_flag,
    coalesce(current_flag IS NULL AND arg_min(a.opposition_recherche, a.place), false) AS masked,
    count(*) FILTER (a.opposition_recherche AND a.date_recueil_opposition IS NULL) > 0 AS undated,
    count(*) FILTER (
        a.opposition_recherche AND a.date_recueil_opposition = winner.date_recueil_opposition
    ) > 0 AS same_day
FROM @query(current_opt_out) winner
JOIN @query(ranked_answers) a USING (ipp_canonique)
WHERE winner.opposition_recherche IS NOT TRUE
GROUP BY ipp_canonique, winner.opposition_recherche
HAVING masked OR undated OR same_day
