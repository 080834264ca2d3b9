-- The last decided review of each pair of real ids, with the persons of the two ids.
WITH
persons AS (SELECT * FROM @query(persons)),
verdicts AS (
    SELECT least(ipp_a, ipp_b) AS one, greatest(ipp_a, ipp_b) AS other, * EXCLUDE (ipp_a, ipp_b)
    FROM identity_reviews
    WHERE same_person IS NOT NULL AND ipp_a <> ipp_b AND NOT @is_void(ipp_a) AND NOT @is_void(ipp_b)
    QUALIFY row_number() OVER (
        PARTITION BY one, other ORDER BY reviewed_at DESC, review_id DESC
    ) = 1
)
SELECT
    one AS ipp_a, other AS ipp_b, same_person, review_id, reviewed_at,
    coalesce(a.person, one) AS person_a, coalesce(b.person, other) AS person_b
FROM verdicts
LEFT JOIN persons a ON a.ipp = one
LEFT JOIN persons b ON b.ipp = other
