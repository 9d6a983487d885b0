WITH counts AS (
    SELECT ip, hour(logged_at) AS hour, count(*) AS n
    FROM requests
    WHERE ip IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT ip, sum(n)::BIGINT AS total_hits, unnest(range(24)) AS hour FROM counts GROUP BY ip
)
SELECT ip, hour::INTEGER AS hour, coalesce(n, 0) AS hits, total_hits
FROM grid
LEFT JOIN counts USING (ip, hour)
