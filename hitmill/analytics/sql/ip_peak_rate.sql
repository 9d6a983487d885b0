WITH rated AS (
    SELECT
        ip,
        logged_at,
        count(*) OVER (PARTITION BY ip ORDER BY epoch_us(logged_at) RANGE 59999999 PRECEDING) AS rate
    FROM (SELECT DISTINCT * FROM requests WHERE ip IS NOT NULL AND logged_at IS NOT NULL)
)
SELECT
    ip,
    count(*) AS hits,
    max(rate) AS peak_rate,
    first(logged_at ORDER BY rate DESC, logged_at) AS peak_at,
    count(*) FILTER (rate > 30) AS over_limit
FROM rated
GROUP BY ALL
