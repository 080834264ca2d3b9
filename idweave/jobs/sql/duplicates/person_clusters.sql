WITH RECURSIVE
merges AS (SELECT ipp_source AS a, ipp_canonique AS b FROM @query(id_mapping)),
ids AS (
    SELECT *
    FROM (SELECT ipp FROM patients UNION SELECT a FROM merges UNION SELECT b FROM merges)
    WHERE NOT @is_blank(ipp) AND ipp <> '999999999'
),
links AS MATERIALIZED (
    SELECT unnest([a, b]) AS one, unnest([b, a]) AS other
    FROM (SELECT * FROM merges UNION SELECT ipp_a, ipp_b FROM @query(duplicate_pairs_near))
    WHERE a IN (SELECT * FROM ids) AND b IN (SELECT * FROM ids)
),
reachable(ipp, member) AS (
    SELECT ipp, ipp FROM ids
    UNION
    SELECT ipp, other FROM reachable JOIN links ON one = member
)
SELECT ipp, min(member) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ipp
