SELECT
    ipp AS ipp_source,
    CASE
        WHEN @status(statut) = 'DEPRECIE' AND trim(ipp_principal, ' ') <> '' THEN ipp_principal
        ELSE ipp
    END AS ipp_canonique,
    @status(statut) AS statut_nettoye
FROM identifiants_ipp
