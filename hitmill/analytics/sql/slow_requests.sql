SELECT
    request_id,
    url,
    hour(logged_at)::INTEGER AS hour,
    response_time,
    avg(response_time) OVER same_hour AS avg_time
FROM (SELECT DISTINCT * FROM requests)
WHERE url IS NOT NULL AND logged_at IS NOT NULL AND response_time IS NOT NULL
WINDOW same_hour AS (PARTITION BY url, hour(logged_at))
QUALIFY response_time::HUGEINT * count(*) OVER same_hour > 5 * sum(response_time) OVER same_hour
