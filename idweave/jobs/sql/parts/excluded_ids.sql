-- Every id that leads to a patient whose answers keep them out of research.
WITH excluded AS MATERIALIZED (
    SELECT
        ipp_canonique AS final_ipp,
        CASE opposition_recherche
            WHEN true THEN 'objection' WHEN false THEN 'hidden_objection' ELSE 'unclear'
        END AS reason,
        date_recueil_opposition AS answer_date
    FROM @query(current_opt_out)
    WHERE opposition_recherche IS NOT FALSE
        OR ipp_canonique IN (SELECT ipp_canonique FROM @query(hidden_objections))
)
SELECT final_ipp AS ipp_canonique, * FROM excluded
UNION
SELECT ipp_source, excluded.* FROM excluded JOIN @query(id_mapping) ON ipp_canonique = final_ipp
