WITH usable AS (
    SELECT *, count(url) OVER (PARTITION BY ip, url) AS url_hits FROM requests WHERE ip IS NOT NULL
)
SELECT
    ip,
    count(*) AS hits,
    count(DISTINCT url) AS urls,
    count(DISTINCT logged_at::DATE) AS active_days,
    count(*) FILTER (left(status, 1) IN ('4', '5')) AS failures,
    try_cast(coalesce(sum(body_bytes), 0) AS BIGINT) AS total_bytes,
    first(url ORDER BY url_hits DESC, url) AS top_url
FROM usable
GROUP BY ALL
