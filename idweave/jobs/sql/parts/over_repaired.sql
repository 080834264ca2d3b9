-- A statement over the four source tables with their garbled values repaired.
WITH
fixes AS MATERIALIZED (SELECT original, repaired FROM @query(repairs)),
p AS MATERIALIZED (
    SELECT
        @fixed(ipp) AS ipp, @fixed(nom_naissance) AS nom_naissance, @fixed(nom_usuel) AS nom_usuel,
        @fixed(prenoms) AS prenoms, @fixed(date_naissance) AS date_naissance, @fixed(sexe) AS sexe,
        @fixed(date_deces) AS date_deces, @fixed(date_fin_validite) AS date_fin_validite
    FROM patients
),
r AS MATERIALIZED (
    SELECT
        @fixed(ipp) AS ipp, @fixed(statut) AS statut, @fixed(ipp_principal) AS ipp_principal,
        @fixed(date_modification) AS date_modification
    FROM identifiants_ipp
),
a AS MATERIALIZED (
    SELECT
        @fixed(ipp) AS ipp, @fixed(ligne_adresse) AS ligne_adresse,
        @fixed(code_postal) AS code_postal, @fixed(ville) AS ville, @fixed(pays) AS pays,
        @fixed(type_adresse) AS type_adresse, @fixed(date_debut) AS date_debut,
        @fixed(date_fin) AS date_fin
    FROM adresses
),
o AS MATERIALIZED (
    SELECT
        @fixed(ipp) AS ipp, @fixed(opposition) AS opposition, @fixed(date_recueil) AS date_recueil
    FROM opposition_recherche
)
SELECT * FROM (
    WITH
    patients AS (SELECT * FROM p),
    identifiants_ipp AS (SELECT * FROM r),
    adresses AS (SELECT * FROM a),
    opposition_recherche AS (SELECT * FROM o)
    SELECT * FROM $statement
)
