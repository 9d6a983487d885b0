WITH RECURSIVE moves AS (
    SELECT DISTINCT previous_url, url FROM page_views WHERE continues_visit
), reached (url, depth, via_url) USING KEY (url) AS (
    SELECT DISTINCT url, 0, NULL::VARCHAR FROM page_views WHERE url = 'shop/home/index'
    UNION ALL
    SELECT moves.url, min(depth) + 1, min(previous_url)
    FROM reached
    JOIN moves ON previous_url = reached.url
    WHERE moves.url NOT IN (SELECT url FROM recurring.reached)
    GROUP BY moves.url
)
SELECT url, depth, via_url FROM (SELECT DISTINCT url FROM page_views) LEFT JOIN reached USING (url)
