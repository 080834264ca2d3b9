SELECT
    coalesce(gender_fhir, 'ALL') AS gender,
    coalesce(born_in, 'ALL') AS birth_decade,
    count(*) AS patient_count,
    count(*) FILTER (flag) AS objecting,
    count(*) FILTER (NOT flag) AS not_objecting,
    count(*) FILTER (flag IS NULL) AS undetermined,
    objecting / nullif(objecting + not_objecting, 0) AS objection_rate
FROM (
    SELECT
        gender_fhir,
        coalesce((year(date_naissance_norm) // 10 * 10)::VARCHAR, 'unknown') AS born_in,
        o.opposition_recherche AS flag
    FROM @query(best_record) LEFT JOIN @query(current_opt_out) o USING (ipp_canonique)
    WHERE ipp_canonique IS NOT NULL
)
GROUP BY CUBE (gender_fhir, born_in)
HAVING patient_count > 0
