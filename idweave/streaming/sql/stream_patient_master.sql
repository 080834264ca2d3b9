SELECT * FROM @query(patient_master_upsert)
