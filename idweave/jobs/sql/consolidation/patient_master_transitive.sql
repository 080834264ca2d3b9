-- The usual consolidation over a registry in which every chain is cut down to one hop.
WITH
chains AS (SELECT * FROM @query(id_resolution_transitive)),
shortcuts AS MATERIALIZED (
    SELECT ipp, statut_nettoye AS statut, final_ipp AS ipp_principal
    FROM @query(registry_current) JOIN chains USING (ipp)
)
SELECT * FROM (
    WITH identifiants_ipp AS (SELECT * FROM shortcuts)
    SELECT m.*, c.source_ids
    FROM @query(patient_master) m
    JOIN (
        SELECT ipp_canonique, count(DISTINCT ipp) AS source_ids
        FROM @query(resolved_patients)
        GROUP BY ipp_canonique
    ) c ON c.ipp_canonique IS NOT DISTINCT FROM m.ipp_canonique
)
