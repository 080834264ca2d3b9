SELECT
    ipp,
    CASE
        WHEN @status(statut) = 'DEPRECIE' AND trim(ipp_principal, ' ') <> '' THEN ipp_principal
        ELSE ipp
    END AS ipp_canonique,
    @status(statut) AS statut_nettoye,
    @date(r.date_modification) AS date_modification,
    count(*) OVER (PARTITION BY ipp) AS registry_rows
FROM identifiants_ipp r
WHERE ipp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ipp ORDER BY @date(r.date_modification) DESC, ipp_canonique, statut_nettoye
) = 1
