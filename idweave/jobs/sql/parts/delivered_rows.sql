-- The records of the four extracts, spread over the columns of all four tables.
SELECT
    extract_name AS source_table, file_id, line_no, extracted_at, header, is_faultless, ipp,
    to_json(cells)::VARCHAR AS record_json,
    cells['nom_naissance'] AS nom_naissance, cells['nom_usuel'] AS nom_usuel,
    cells['prenoms'] AS prenoms, cells['date_naissance'] AS date_naissance, cells['sexe'] AS sexe,
    cells['date_deces'] AS date_deces, cells['date_fin_validite'] AS date_fin_validite,
    cells['statut'] AS statut, cells['ipp_principal'] AS ipp_principal,
    cells['date_modification'] AS date_modification,
    cells['ligne_adresse'] AS ligne_adresse, cells['code_postal'] AS code_postal,
    cells['ville'] AS ville, cells['pays'] AS pays, cells['type_adresse'] AS type_adresse,
    cells['date_debut'] AS date_debut, cells['date_fin'] AS date_fin,
    cells['opposition'] AS opposition, cells['date_recueil'] AS date_recueil
FROM @query(file_records)
WHERE extract_name IN (SELECT source_table FROM @query(source_columns))
