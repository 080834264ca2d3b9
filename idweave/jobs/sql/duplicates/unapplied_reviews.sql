SELECT ipp_a, ipp_b, if(same_person, 'merge', 'split') AS action, review_id, reviewed_at
FROM @query(standing_verdicts)
WHERE same_person <> (person_a = person_b)
