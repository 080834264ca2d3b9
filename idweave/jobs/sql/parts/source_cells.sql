-- Every value of the four source tables, with the id and, for an address, the country of its row.
SELECT 'patients' AS source_table, column_name, cell, row_ipp, NULL AS country
FROM (SELECT *, ipp AS row_ipp FROM patients)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    ipp, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite
))
UNION ALL
SELECT 'identifiants_ipp', column_name, cell, row_ipp, NULL
FROM (SELECT *, ipp AS row_ipp FROM identifiants_ipp)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ipp, statut, ipp_principal, date_modification))
UNION ALL
SELECT 'adresses', column_name, cell, row_ipp, country
FROM (SELECT *, ipp AS row_ipp, pays AS country FROM adresses)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    ipp, ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin
))
UNION ALL
SELECT 'opposition_recherche', column_name, cell, row_ipp, NULL
FROM (SELECT *, ipp AS row_ipp FROM opposition_recherche)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (ipp, opposition, date_recueil))
