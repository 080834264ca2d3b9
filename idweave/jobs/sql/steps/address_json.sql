SELECT ipp, @address_json(a) AS adresse_json FROM adresses a
