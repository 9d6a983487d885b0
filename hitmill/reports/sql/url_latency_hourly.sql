WITH timed AS (
    SELECT url, hour(logged_at) AS hour, response_time
    FROM requests
    WHERE url IS NOT NULL AND logged_at IS NOT NULL AND response_time IS NOT NULL
), grid AS (
    SELECT url, avg(response_time) AS overall_avg_time, unnest(range(24)) AS hour
    FROM timed
    GROUP BY url
)
SELECT
    url,
    hour::INTEGER AS hour,
    count(response_time) AS hits,
    coalesce(avg(response_time), 0) AS avg_time,
    overall_avg_time
FROM grid
LEFT JOIN timed USING (url, hour)
GROUP BY ALL
