WITH counts AS (
    SELECT url, logged_at::DATE AS log_date, hour(logged_at)::INTEGER AS hour, count(*) AS hits
    FROM requests
    WHERE url IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY ALL
), moments AS (
    SELECT
        *,
        (SELECT count(DISTINCT log_date) FROM counts) AS days,
        sum(hits) OVER same_hour AS total,
        sum(hits * hits) OVER same_hour AS squares
    FROM counts
    WINDOW same_hour AS (PARTITION BY url, hour)
)
SELECT url, log_date, hour, hits, total / days AS mean_hits, sqrt(days * squares - total * total) / days AS sd_hits
FROM moments
WHERE hits >= 5 AND days * hits - total > 3 * sqrt(days * squares - total * total)
