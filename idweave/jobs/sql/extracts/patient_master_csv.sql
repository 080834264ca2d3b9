WITH
delivered AS MATERIALIZED (SELECT * FROM @query(delivered_rows)),
patients AS (SELECT * FROM delivered WHERE source_table = 'patients'),
identifiants_ipp AS (SELECT * FROM delivered WHERE source_table = 'identifiants_ipp'),
adresses AS (SELECT * FROM delivered WHERE source_table = 'adresses'),
opposition_recherche AS (SELECT * FROM delivered WHERE source_table = 'opposition_recherche'),
homes AS (
    SELECT ipp_canonique, first(record_json ORDER BY first_day DESC, record_json DESC) AS home
    FROM @query(resolved_addresses)
    WHERE is_open
    GROUP BY ipp_canonique
),
exported AS (
    SELECT m.* REPLACE (home AS adresse_json)
    FROM @query(patient_master) m LEFT JOIN homes USING (ipp_canonique)
)
-- CSV cannot tell empty text from null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END FROM exported
