WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY hits DESC, ip) AS place
    FROM (
        SELECT logged_at::DATE AS log_date, ip, count(*) AS hits
        FROM requests
        WHERE ip IS NOT NULL AND logged_at IS NOT NULL
        GROUP BY ALL
    )
)
SELECT today.log_date, today.place::INTEGER AS place, today.ip, today.hits, eve.place AS previous_place
FROM ranked AS today
LEFT JOIN ranked AS eve ON eve.ip = today.ip AND eve.log_date = today.log_date - 1
WHERE today.place <= 10
