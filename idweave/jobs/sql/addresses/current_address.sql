SELECT ipp_canonique, adresse_json FROM @query(chosen_addresses)
