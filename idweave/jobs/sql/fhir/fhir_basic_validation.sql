SELECT ipp_canonique, violation, if(violation = 'joined_given', 'warning', 'error') AS severity
FROM (
    SELECT
        ipp_canonique,
        ipp_canonique IS NULL AS missing_id,
        NOT regexp_full_match(ipp_canonique, '[A-Za-z0-9.-]{1,64}') AS bad_id,
        nom_naissance_norm = '' AS empty_family,
        prenoms_norm IS NULL AS null_given,
        prenoms_norm = '' AS empty_given,
        contains(prenoms_norm, ',') AS joined_given
    FROM @query(best_record)
)
UNPIVOT (broken FOR violation IN (
    missing_id, bad_id, empty_family, null_given, empty_given, joined_given
))
WHERE broken
