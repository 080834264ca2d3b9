WITH
lives AS (
    SELECT ipp_canonique, date_naissance_norm AS born, date_deces_norm AS died
    FROM @query(best_record)
    WHERE ipp_canonique IS NOT NULL
),
moves AS (SELECT * FROM lives JOIN @query(resolved_addresses) USING (ipp_canonique)),
answers AS (
    SELECT *, date_recueil_opposition AS answered
    FROM lives JOIN @query(ranked_answers) USING (ipp_canonique)
)
SELECT ipp_canonique, anomaly, count(*) AS row_count
FROM (
    SELECT ipp_canonique, 'death_before_birth' AS anomaly FROM lives WHERE died < born
    UNION ALL SELECT ipp_canonique, 'address_before_birth' FROM moves WHERE first_day < born
    UNION ALL SELECT ipp_canonique, 'address_after_death' FROM moves WHERE first_day > died
    UNION ALL
    SELECT ipp_canonique, 'address_ends_before_start' FROM moves WHERE last_day < first_day
    UNION ALL SELECT ipp_canonique, 'answer_before_birth' FROM answers WHERE answered < born
    UNION ALL SELECT ipp_canonique, 'answer_after_death' FROM answers WHERE answered > died
)
GROUP BY ipp_canonique, anomaly
