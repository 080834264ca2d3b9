SELECT * FROM adresses WHERE @is_blank(date_fin)
