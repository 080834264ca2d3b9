-- CSV cannot tell empty text from null.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM @query(patient_master)
