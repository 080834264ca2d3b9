-- A statement as if the registry were empty, so that every id is a patient of its own.
WITH no_entries AS MATERIALIZED (SELECT * FROM identifiants_ipp WHERE false)
SELECT * FROM (WITH identifiants_ipp AS (SELECT * FROM no_entries) SELECT * FROM $statement)
