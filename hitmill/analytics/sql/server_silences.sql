WITH logged AS (
    SELECT DISTINCT request_id, server_name, logged_at FROM requests WHERE logged_at IS NOT NULL
), gaps AS (
    SELECT
        server_name,
        lag(logged_at) OVER (PARTITION BY server_name ORDER BY logged_at) AS silent_from,
        logged_at AS silent_to
    FROM logged
    QUALIFY silent_to > silent_from + INTERVAL 1 HOUR
)
SELECT gaps.*, count(request_id) FILTER (logged.server_name <> gaps.server_name) AS other_hits
FROM gaps
LEFT JOIN logged ON logged_at > silent_from AND logged_at < silent_to
GROUP BY ALL
