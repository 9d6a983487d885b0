WITH RECURSIVE path (step, url) AS (
    VALUES (1, 'shop/cart/add'), (2, 'shop/cart'), (3, 'shop/order/check'), (4, 'shop/order/pay')
),
ordered AS (
    SELECT ip, url, logged_at, row_number() OVER in_order AS place,
        coalesce(logged_at > lag(logged_at) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM (
        SELECT DISTINCT request_id, ip, url, logged_at FROM requests
        WHERE ip IS NOT NULL AND url IS NOT NULL AND logged_at IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY ip ORDER BY logged_at, request_id)
),
visited AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY place) AS visit FROM ordered),
reached AS (
    SELECT 0 AS step, ip, visit, 0::BIGINT AS place, NULL::TIMESTAMP AS began, logged_at
    FROM visited WHERE opens
    UNION ALL
    SELECT path.step, later.ip, later.visit, min(later.place),
        coalesce(min(began), min(later.logged_at)), min(later.logged_at)
    FROM reached
    JOIN path ON path.step = reached.step + 1
    JOIN visited AS later ON later.ip = reached.ip AND later.visit = reached.visit
        AND later.url = path.url AND later.place > reached.place
    GROUP BY path.step, later.ip, later.visit
)
SELECT step, url, count(ip) AS visits, count(DISTINCT ip) AS ips,
    count(ip) / nullif((SELECT count(*) FROM reached AS r WHERE r.step = path.step - 1), 0) AS share,
    avg(epoch_us(logged_at) - epoch_us(began)) / 1e6 AS avg_seconds
FROM path LEFT JOIN reached USING (step)
GROUP BY step, url
