SELECT ipp_canonique, @patient_json(b) AS patient_fhir_json FROM @query(best_record) b
