WITH entries AS (
    SELECT
        ipp,
        coalesce(@status(statut), '') AS status,
        CASE WHEN trim(ipp_principal, ' ') <> '' THEN ipp_principal END AS principal
    FROM identifiants_ipp
    WHERE ipp IS NOT NULL
),
merges AS (SELECT * FROM entries WHERE status = 'DEPRECIE' AND principal <> ipp)
SELECT ipp_source AS ipp, 'several_targets' AS issue
FROM @query(id_mapping)
WHERE ipp_source IS NOT NULL
GROUP BY ipp_source
HAVING count(DISTINCT ipp_canonique) > 1
UNION SELECT ipp, 'no_target' FROM entries WHERE status = 'DEPRECIE' AND principal IS NULL
UNION SELECT ipp, 'self_target' FROM entries WHERE status = 'DEPRECIE' AND principal = ipp
UNION SELECT ipp, 'unknown_target' FROM merges WHERE principal NOT IN (SELECT ipp FROM entries)
UNION
SELECT ipp, 'deprecated_target'
FROM merges
WHERE principal IN (SELECT ipp FROM entries WHERE status = 'DEPRECIE')
UNION SELECT ipp, 'ignored_target' FROM entries WHERE status <> 'DEPRECIE' AND principal IS NOT NULL
UNION SELECT ipp, 'unknown_status' FROM entries WHERE status NOT IN ('ACTIF', 'DEPRECIE')
