-- The resolved patient rows, numbered from the best of each canonical id.
SELECT
    *,
    row_number() OVER (
        PARTITION BY ipp_canonique
        ORDER BY
            statut_nettoye IS DISTINCT FROM 'ACTIF', NOT @is_blank(date_fin_validite), ipp,
            nom_naissance_norm DESC, prenoms_norm DESC, date_naissance_norm DESC,
            gender_fhir DESC, date_deces_norm DESC, nom_usuel DESC, prenoms DESC
    ) AS place
FROM @query(resolved_patients)
