-- The resolved answers, numbered from the one that each canonical id keeps.
SELECT
    *,
    row_number() OVER (
        PARTITION BY ipp_canonique
        ORDER BY
            date_recueil_opposition DESC, ipp = ipp_canonique DESC, ipp,
            opposition_recherche DESC, opposition_recherche_raw DESC
    ) AS place
FROM (
    SELECT o.*, coalesce(m.ipp_canonique, o.ipp) AS ipp_canonique
    FROM @query(opt_out_decode) o
    LEFT JOIN @query(id_mapping) m ON m.ipp_source = o.ipp
)
