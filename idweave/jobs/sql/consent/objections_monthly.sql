WITH objections AS (SELECT * FROM @query(opt_out_periods) WHERE opposition_recherche),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(valid_from)), max(greatest(valid_from, valid_to)), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM objections
)
SELECT
    month_start,
    count(*) FILTER (date_trunc('month', valid_from) = month_start) AS started,
    count(*) FILTER (date_trunc('month', valid_to) = month_start) AS ended,
    count(*) FILTER (valid_to IS NULL OR valid_to > last_day(month_start)) AS standing
FROM months
JOIN objections ON valid_from <= last_day(month_start)
GROUP BY month_start
