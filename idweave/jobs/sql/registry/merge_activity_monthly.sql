SELECT
    *,
    CASE WHEN month_start IS NOT NULL THEN sum(merged_ids) OVER (ORDER BY month_start)::BIGINT END
        AS merged_to_date
FROM (
    SELECT
        date_trunc('month', date_modification)::DATE AS month_start,
        count(*) AS merged_ids,
        count(DISTINCT ipp_canonique) AS principal_ids
    FROM @query(registry_current)
    WHERE ipp_canonique <> ipp
    GROUP BY month_start
)
