WITH compared AS (
    SELECT
        coalesce(a.ipp_canonique, b.ipp_canonique) AS ipp_canonique,
        CASE
            WHEN b.patient_fhir_json IS NULL THEN 'insert'
            WHEN a.patient_fhir_json IS NULL THEN 'delete'
            ELSE 'update'
        END AS change_type,
        to_json(b) AS old_row,
        to_json(a) AS new_row,
        a.adresse_json, a.opposition_recherche, a.patient_fhir_json
    FROM @query(patient_master) b
    FULL JOIN @query(patient_master_upsert) a
        ON a.ipp_canonique IS NOT DISTINCT FROM b.ipp_canonique
)
SELECT
    ipp_canonique, change_type,
    list_filter(
        json_keys(new_row),
        lambda name: change_type = 'update' AND (old_row -> name) <> (new_row -> name)
    ) AS changed_columns,
    adresse_json, opposition_recherche, patient_fhir_json
FROM compared
WHERE old_row IS DISTINCT FROM new_row
