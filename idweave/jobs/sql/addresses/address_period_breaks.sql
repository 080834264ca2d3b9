WITH periods AS (
    SELECT DISTINCT ipp_canonique, first_day AS period_start, last_day AS period_end
    FROM @query(resolved_addresses)
    WHERE ipp_canonique IS NOT NULL AND first_day IS NOT NULL AND (is_open OR last_day >= first_day)
),
compared AS (
    SELECT
        *,
        bool_or(period_end IS NULL) OVER earlier AS after_endless,
        period_start - max(period_end) OVER earlier - 1 AS uncovered
    FROM periods
    WINDOW earlier AS (
        PARTITION BY ipp_canonique ORDER BY period_start, period_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    ipp_canonique, period_start, period_end,
    CASE WHEN after_endless OR uncovered < 0 THEN 'overlap' WHEN uncovered > 0 THEN 'gap' END
        AS break_type,
    CASE WHEN break_type = 'gap' THEN uncovered::INT END AS gap_days
FROM compared
WHERE break_type IS NOT NULL
