SELECT
    ipp, ipp_canonique, statut_nettoye, date_fin_validite,
    CASE WHEN statut_nettoye = 'ACTIF' THEN 0 ELSE 1 END AS priorite_statut,
    CASE WHEN @is_blank(date_fin_validite) THEN 0 ELSE 1 END AS priorite_validite
FROM @query(resolved_patients)
