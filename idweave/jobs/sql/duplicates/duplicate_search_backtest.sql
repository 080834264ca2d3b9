WITH
ids AS MATERIALIZED (
    SELECT
        ipp, coalesce(person, ipp) AS person,
        ipp IN (SELECT ipp_canonique FROM @query(comparable_patients over unmerged)) AS comparable
    FROM (SELECT DISTINCT ipp FROM patients WHERE NOT @is_void(ipp))
    LEFT JOIN @query(persons) USING (ipp)
),
same_by_merge AS (
    SELECT a.ipp AS ipp_a, b.ipp AS ipp_b, true AS is_merged
    FROM ids a JOIN ids b USING (person)
    WHERE a.ipp < b.ipp
),
labelled AS (
    SELECT
        coalesce(differs_in, if(a.comparable AND b.comparable, 'missed', 'not_comparable')) AS kind,
        coalesce(same_person, is_merged) AS same
    FROM same_by_merge
    FULL JOIN @query(standing_verdicts) USING (ipp_a, ipp_b)
    FULL JOIN @query(duplicate_pairs_near over unmerged) USING (ipp_a, ipp_b)
    JOIN ids a ON a.ipp = ipp_a
    JOIN ids b ON b.ipp = ipp_b
),
outcomes(outcome, is_found) AS (
    VALUES
        ('none', true), ('family', true), ('given', true), ('birth_date', true),
        ('not_comparable', false), ('missed', false)
)
SELECT *, same_pairs / nullif(sum(same_pairs) OVER (), 0) AS recall_share
FROM (
    SELECT
        outcome,
        count(*) FILTER (same) AS same_pairs,
        count(*) FILTER (NOT same) AS different_pairs,
        CASE WHEN is_found THEN count(kind) - count(same) END AS unlabelled_pairs,
        CASE WHEN is_found THEN same_pairs / nullif(count(same), 0) END AS pair_precision
    FROM outcomes LEFT JOIN labelled ON kind = outcome
    GROUP BY outcome, is_found
)
