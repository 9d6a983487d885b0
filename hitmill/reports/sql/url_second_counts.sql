SELECT
    url,
    strftime(logged_at, '%H:%M:%S') AS time_of_day,
    count(*) AS hits,
    (sum(count(*)) OVER (PARTITION BY url))::BIGINT AS total_hits
FROM requests
WHERE url IS NOT NULL AND logged_at IS NOT NULL
GROUP BY url, time_of_day
