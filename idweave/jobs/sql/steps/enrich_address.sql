SELECT * EXCLUDE (ipp, nom_usuel, prenoms)
FROM @query(best_record) LEFT JOIN @query(current_address) USING (ipp_canonique)
