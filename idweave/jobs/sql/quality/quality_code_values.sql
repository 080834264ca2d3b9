SELECT 'sexe' AS column_name, sexe AS raw_value, @gender(sexe) AS decoded, count(*) AS row_count
FROM patients
GROUP BY sexe
UNION ALL
SELECT
    'statut', statut,
    CASE WHEN @status(statut) IN ('ACTIF', 'DEPRECIE') THEN @status(statut) END, count(*)
FROM identifiants_ipp
GROUP BY statut
UNION ALL
SELECT 'opposition', opposition, @objects(opposition)::VARCHAR, count(*)
FROM opposition_recherche
GROUP BY opposition
