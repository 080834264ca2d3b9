SELECT
    ipp_canonique,
    min(ipp_canonique) OVER same_traits AS group_id,
    count(*) OVER same_traits AS group_size,
    family_key, given_key, birth_date
FROM @query(comparable_patients)
WINDOW same_traits AS (PARTITION BY family_key, given_key, birth_date)
QUALIFY group_size > 1
