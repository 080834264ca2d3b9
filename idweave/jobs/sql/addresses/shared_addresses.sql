SELECT
    line_key, postal_code,
    count(*) AS patient_count,
    count(DISTINCT @filled(nom_naissance_norm)) AS surname_count
FROM (
    SELECT *, @street_key(ligne_adresse) AS line_key, @postcode_key(code_postal) AS postal_code
    FROM @query(chosen_addresses)
)
JOIN @query(best_record) USING (ipp_canonique)
WHERE ipp_canonique <> '999999999' AND line_key NOT IN ('', 'NULL') AND postal_code IS NOT NULL
GROUP BY line_key, postal_code
HAVING patient_count > 1
