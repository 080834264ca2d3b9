-- Each registered id with the end of its chain of merges, which stops short of any void id.
WITH usable AS MATERIALIZED (
    SELECT
        ipp, statut_nettoye AS statut,
        CASE WHEN NOT @is_void(ipp_canonique) THEN ipp_canonique END AS ipp_principal,
        date_modification::VARCHAR AS date_modification
    FROM @query(registry_current)
    WHERE NOT @is_void(ipp)
)
SELECT ipp, final_ipp AS person, statut, date_modification
FROM usable
JOIN (
    WITH identifiants_ipp AS (SELECT * FROM usable) SELECT * FROM @query(id_resolution_transitive)
) USING (ipp)
