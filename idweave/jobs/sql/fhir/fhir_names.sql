WITH items AS (
    SELECT
        *,
        CASE
            WHEN list_has_all(['VARCHAR', 'NULL'], @json_item_types(prenoms))
                THEN from_json(prenoms, '["VARCHAR"]')
            ELSE coalesce(string_split(prenoms_norm, ','), [])
        END AS items,
        @capitals(nom_usuel) AS usual_capitals
    FROM @query(best_record)
    WHERE ipp_canonique IS NOT NULL
),
parts AS (
    SELECT
        ipp_canonique,
        @filled(nom_naissance_norm) AS official,
        @filled(usual_capitals) AS usual,
        [trim(item, ' ') FOR item IN items IF NOT @is_blank(item)] AS given_names
    FROM items
)
SELECT ipp_canonique, 'official' AS name_use, official AS family_name, given_names
FROM parts
WHERE official IS NOT NULL OR len(given_names) > 0
UNION ALL
SELECT ipp_canonique, 'usual', usual, given_names
FROM parts
WHERE usual IS NOT NULL AND usual IS DISTINCT FROM official
