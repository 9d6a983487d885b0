-- Each usable request once, beside the same client's request before it.
SELECT
    *,
    lag(url) OVER in_order AS previous_url,
    epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER in_order AS pause_micros,
    coalesce(pause_micros <= 30 * 60 * 1000000, false) AS continues_visit
FROM (
    SELECT DISTINCT request_id, ip, url, logged_at
    FROM requests
    WHERE ip IS NOT NULL AND url IS NOT NULL AND logged_at IS NOT NULL
)
WINDOW in_order AS (PARTITION BY ip ORDER BY logged_at, request_id)
