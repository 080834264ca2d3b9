WITH
chains AS (SELECT ipp, person AS final_ipp FROM @query(persons)),
latest AS (
    SELECT *
    FROM (
        SELECT a.*, coalesce(c.final_ipp, a.ipp) AS final_ipp
        FROM @query(opt_out_decode) a LEFT JOIN chains c USING (ipp)
    )
    QUALIFY row_number() OVER (
        PARTITION BY final_ipp
        ORDER BY date_recueil_opposition DESC, ipp = final_ipp DESC, ipp, opposition_recherche DESC
    ) = 1
)
SELECT
    m.ipp_canonique, m.opposition_recherche AS current_flag,
    latest.final_ipp, latest.ipp AS filed_under, latest.date_recueil_opposition
FROM @query(patient_master) m
LEFT JOIN chains c ON c.ipp = m.ipp_canonique
JOIN latest ON latest.final_ipp = coalesce(c.final_ipp, m.ipp_canonique)
WHERE latest.opposition_recherche AND m.opposition_recherche IS NOT TRUE
    AND NOT @is_void(m.ipp_canonique)
