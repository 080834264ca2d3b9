SELECT * FROM @query(patient_master)
