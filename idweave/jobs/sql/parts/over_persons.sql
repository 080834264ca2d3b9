-- A statement over the patient rows that have a real id, and a registry of one hop to each person.
WITH
to_person AS MATERIALIZED (SELECT *, person AS ipp_principal FROM @query(persons)),
identified AS MATERIALIZED (SELECT * FROM patients WHERE NOT @is_void(ipp))
SELECT * FROM (
    WITH identifiants_ipp AS (SELECT * FROM to_person), patients AS (SELECT * FROM identified)
    SELECT * FROM $statement
)
