-- Every address row with each registry row of its id.
SELECT
    a.*,
    coalesce(m.ipp_canonique, a.ipp) AS ipp_canonique,
    @is_blank(a.date_fin) AS is_open,
    @date(a.date_debut) AS first_day,
    @date(a.date_fin) AS last_day,
    @address_json(a) AS adresse_json
FROM adresses a
LEFT JOIN @query(id_mapping) m ON m.ipp_source = a.ipp
