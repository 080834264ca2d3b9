WITH identifiers AS (
    SELECT
        ipp_canonique,
        list(json_merge_patch('{}', json_object(
            'use', id_use,
            'value', id_value,
            'period', CASE WHEN period_end IS NOT NULL THEN json_object('end', period_end) END
        )) ORDER BY id_use, id_value) AS identifier
    FROM @query(fhir_identifiers)
    GROUP BY ipp_canonique
),
names AS (
    SELECT
        ipp_canonique,
        list(json_merge_patch('{}', json_object(
            'use', name_use, 'family', family_name, 'given', nullif(given_names, [])
        )) ORDER BY name_use) AS name
    FROM @query(fhir_names)
    GROUP BY ipp_canonique
),
places AS (
    SELECT
        ipp_canonique,
        list(json_merge_patch('{}', json_object(
            'use', address_use,
            'line', CASE WHEN address_line IS NOT NULL THEN [address_line] END,
            'city', city,
            'postalCode', postal_code,
            'country', country,
            'period', CASE WHEN coalesce(period_start, period_end) IS NOT NULL THEN
                json_object('start', period_start, 'end', period_end)
            END
        )) ORDER BY address_no) AS address
    FROM @query(fhir_addresses)
    GROUP BY ipp_canonique
)
SELECT
    ipp_canonique,
    json_merge_patch('{}', json_object(
        'resourceType', 'Patient',
        'id', ipp_canonique,
        'extension', CASE WHEN o.opposition_recherche IS NOT NULL THEN [json_object(
            'url', 'urn:example:opposition-recherche', 'valueBoolean', o.opposition_recherche
        )] END,
        'identifier', identifier,
        'name', name,
        'gender', gender_fhir,
        'birthDate', date_naissance_norm,
        'deceasedDateTime', date_deces_norm,
        'address', address
    ))::VARCHAR AS resource_json
FROM @query(best_record)
JOIN identifiers USING (ipp_canonique)
LEFT JOIN names USING (ipp_canonique)
LEFT JOIN places USING (ipp_canonique)
LEFT JOIN @query(current_opt_out) o USING (ipp_canonique)
WHERE ipp_canonique <> '999999999'
