-- The declared columns of each source table.
SELECT *
FROM (VALUES
    ('patients', [
        'ipp', 'nom_naissance', 'nom_usuel', 'prenoms', 'date_naissance', 'sexe', 'date_deces',
        'date_fin_validite'
    ]),
    ('identifiants_ipp', ['ipp', 'statut', 'ipp_principal', 'date_modification']),
    ('adresses', [
        'ipp', 'ligne_adresse', 'code_postal', 'ville', 'pays', 'type_adresse', 'date_debut',
        'date_fin'
    ]),
    ('opposition_recherche', ['ipp', 'opposition', 'date_recueil'])
) declared(source_table, column_names)
