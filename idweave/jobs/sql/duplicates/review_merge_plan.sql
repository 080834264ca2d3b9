WITH RECURSIVE
decided AS MATERIALIZED (SELECT * FROM @query(standing_verdicts)),
links AS MATERIALIZED (
    SELECT unnest([person_a, person_b]) AS one, unnest([person_b, person_a]) AS other
    FROM decided
    WHERE same_person AND person_a <> person_b
),
reachable(person, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT person, other FROM reachable JOIN links ON one = member
),
grouped AS (
    SELECT
        person, count(*) AS group_size,
        first(member ORDER BY statut_nettoye IS DISTINCT FROM 'ACTIF', member) AS survivor_ipp
    FROM reachable LEFT JOIN @query(registry_current) ON ipp = member
    GROUP BY person
),
conflicts AS (
    SELECT person, min(review_id) AS conflict_review_id
    FROM reachable a JOIN reachable b USING (person)
    JOIN decided ON person_a = a.member AND person_b = b.member AND NOT same_person
    GROUP BY person
)
SELECT
    person AS ipp_canonique, survivor_ipp, group_size,
    CASE
        WHEN conflict_review_id IS NOT NULL THEN 'hold'
        WHEN person = survivor_ipp THEN 'keep'
        ELSE 'merge'
    END AS action,
    conflict_review_id
FROM grouped LEFT JOIN conflicts USING (person)
