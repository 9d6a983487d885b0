WITH numbered AS (
    SELECT
        *,
        (sum(if(continues_visit, 0, 1)) OVER (PARTITION BY ip ORDER BY logged_at, request_id))::BIGINT AS visit_no
    FROM page_views
)
SELECT
    ip,
    visit_no,
    min(logged_at) AS start_at,
    max(logged_at) AS end_at,
    count(*) AS hits,
    count(DISTINCT url) AS urls,
    first(url ORDER BY logged_at, request_id) AS entry_url,
    last(url ORDER BY logged_at, request_id) AS exit_url
FROM numbered
GROUP BY ALL
