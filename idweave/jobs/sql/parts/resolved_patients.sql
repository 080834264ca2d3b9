-- Every patient row with each registry row of its id, cleaned.
SELECT
    p.*,
    coalesce(m.ipp_canonique, p.ipp) AS ipp_canonique,
    m.statut_nettoye
FROM @query(cleaned_patients) p
LEFT JOIN @query(id_mapping) m ON m.ipp_source = p.ipp
