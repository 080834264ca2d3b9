WITH chains AS (SELECT * FROM @query(id_resolution_transitive))
SELECT
    ipp,
    final_ipp AS replaced_by,
    to_json({
        'resourceType': 'Patient',
        'id': ipp,
        'active': false,
        'link': [{'other': {'reference': 'Patient/' || final_ipp}, 'type': 'replaced-by'}]
    })::VARCHAR AS resource_json
FROM chains
WHERE final_ipp <> ipp
    AND final_ipp IN (SELECT coalesce(final_ipp, ipp) FROM patients LEFT JOIN chains USING (ipp))
