-- The rows of the source tables, then the faultless delivered records that have an id.
SELECT 'patients' AS source_table, * FROM patients
UNION ALL BY NAME SELECT 'identifiants_ipp' AS source_table, * FROM identifiants_ipp
UNION ALL BY NAME SELECT 'adresses' AS source_table, * FROM adresses
UNION ALL BY NAME SELECT 'opposition_recherche' AS source_table, * FROM opposition_recherche
UNION ALL BY NAME SELECT * FROM @query(delivered_rows) WHERE is_faultless AND ipp IS NOT NULL
