SELECT ipp_canonique, ipp, ligne_adresse, code_postal, ville, pays, first_day AS date_debut
FROM @query(chosen_addresses)
