SELECT * FROM @query(patient_master over repaired)
