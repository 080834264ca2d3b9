SELECT
    source_table, ipp, file_id,
    json_merge_patch('{}', CASE source_table
        WHEN 'patients' THEN to_json(struct_pack(
            nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite
        ))
        WHEN 'identifiants_ipp' THEN to_json(struct_pack(statut, ipp_principal, date_modification))
        WHEN 'adresses' THEN to_json(struct_pack(
            ligne_adresse, code_postal, ville, pays, type_adresse, date_debut, date_fin
        ))
        ELSE to_json(struct_pack(opposition, date_recueil))
    END)::VARCHAR AS row_json
FROM @query(merged_rows)
