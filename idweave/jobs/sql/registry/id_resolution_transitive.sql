-- Walk one hop at a time until the chain ends or comes back to an id that it has passed.
WITH RECURSIVE
state AS (SELECT ipp, nullif(ipp_canonique, ipp) AS target FROM @query(registry_current)),
walks(ipp, here, passed) AS (
    SELECT ipp, ipp, []::VARCHAR[] FROM state
    UNION ALL
    SELECT w.ipp, s.target, list_append(w.passed, w.here)
    FROM walks w JOIN state s ON s.ipp = w.here
    WHERE s.target IS NOT NULL AND NOT list_contains(w.passed, w.here)
),
ends AS (
    SELECT *, list_position(passed, here) AS loop_start
    FROM walks
    QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY ipp)
)
SELECT
    ipp,
    CASE WHEN loop_start IS NULL THEN here ELSE list_min(passed[loop_start:]) END AS final_ipp,
    CASE WHEN loop_start IS NULL THEN len(passed)::INT END AS hops,
    CASE
        WHEN loop_start IS NOT NULL THEN 'cycle'
        WHEN here IN (SELECT ipp FROM state) THEN 'resolved'
        ELSE 'dangling'
    END AS outcome
FROM ends
