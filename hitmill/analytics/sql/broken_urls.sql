WITH answers AS (
    SELECT *, max(logged_at) FILTER (status = '200') OVER (PARTITION BY url) AS last_ok
    FROM (SELECT DISTINCT * FROM requests WHERE url IS NOT NULL)
)
SELECT url, last_ok, min(logged_at) AS first_miss, count(*) AS misses, count(DISTINCT ip) AS ips
FROM answers
WHERE status = '404' AND logged_at > last_ok
GROUP BY ALL
HAVING count(*) >= 3
