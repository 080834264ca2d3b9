-- Consolidate every day's state separately. Each id gets the number of its state as a prefix.
WITH
stated AS MATERIALIZED (
    SELECT * FROM @query(stated_rows) WHERE source_table IN ('patients', 'identifiants_ipp')
),
states AS MATERIALIZED (
    SELECT
        first_day,
        lead(first_day) OVER (ORDER BY first_day NULLS FIRST) AS next_day,
        1000000 + row_number() OVER (ORDER BY first_day NULLS FIRST) AS state
    FROM (SELECT extracted_at::DATE AS first_day FROM stated UNION SELECT NULL)
),
daily AS MATERIALIZED (
    SELECT
        source_table, nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces,
        date_fin_validite, statut,
        state || stated.ipp AS ipp,
        CASE WHEN trim(ipp_principal, ' ') <> '' THEN state || ipp_principal END AS ipp_principal
    FROM stated JOIN states ON extracted_at IS NULL OR extracted_at::DATE <= first_day
    QUALIFY rank() OVER (
        PARTITION BY state, source_table, stated.ipp ORDER BY extracted_at DESC, file_id DESC
    ) = 1
),
records AS (
    WITH
    patients AS (SELECT * FROM daily WHERE source_table = 'patients'),
    identifiants_ipp AS (SELECT * FROM daily WHERE source_table = 'identifiants_ipp')
    SELECT * REPLACE (ipp_canonique[8:] AS ipp_canonique), ipp_canonique[:7]::BIGINT AS state
    FROM @query(best_record)
),
islands AS (
    SELECT
        *,
        @patient_json(r) AS patient_fhir_json,
        state - row_number() OVER (PARTITION BY ipp_canonique, patient_fhir_json ORDER BY state)
            AS island
    FROM records r JOIN states USING (state)
)
SELECT
    ipp_canonique,
    row_number() OVER (PARTITION BY ipp_canonique ORDER BY min(state))::INT AS version_no,
    first(first_day ORDER BY state) AS valid_from,
    last(next_day ORDER BY state) AS valid_to,
    patient_fhir_json
FROM islands
GROUP BY ipp_canonique, patient_fhir_json, island
