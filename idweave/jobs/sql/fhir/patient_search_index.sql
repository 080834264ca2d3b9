WITH
records AS (SELECT * FROM @query(best_record) WHERE ipp_canonique IS NOT NULL),
names AS (SELECT * FROM @query(fhir_names)),
entries AS (
    SELECT 'identifier' AS search_param, id_value AS search_value, ipp_canonique
    FROM @query(fhir_identifiers)
    UNION SELECT 'family', @letters(family_name), ipp_canonique FROM names
    UNION
    SELECT 'given', @letters(given), ipp_canonique
    FROM (SELECT ipp_canonique, unnest(given_names) AS given FROM names)
    UNION SELECT 'birthdate', date_naissance_norm::VARCHAR, ipp_canonique FROM records
    UNION SELECT 'gender', gender_fhir, ipp_canonique FROM records
    UNION
    SELECT 'address-postalcode', postal_code, ipp_canonique
    FROM @query(fhir_addresses)
    WHERE address_use = 'home'
)
SELECT * FROM entries WHERE search_value <> ''
