WITH daily AS (
    SELECT ipp_canonique, date_recueil_opposition AS answer_day, opposition_recherche
    FROM @query(ranked_answers)
    WHERE ipp_canonique IS NOT NULL AND answer_day IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY ipp_canonique, answer_day)
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ipp_canonique ORDER BY answer_day)
        - row_number() OVER (PARTITION BY ipp_canonique, opposition_recherche ORDER BY answer_day)
            AS island
    FROM daily
)
SELECT
    ipp_canonique,
    min(answer_day) AS valid_from,
    lead(min(answer_day)) OVER (PARTITION BY ipp_canonique ORDER BY min(answer_day)) AS valid_to,
    opposition_recherche,
    count(*) AS answer_days
FROM islands
GROUP BY ipp_canonique, opposition_recherche, island
