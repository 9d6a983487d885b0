WITH slots AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, logged_at) AS slot,
        count(*) AS hits,
        count(*) FILTER (starts_with(status, '5')) AS errors
    FROM requests
    WHERE logged_at IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
), bad_slots AS (
    SELECT *, lag(slot) OVER (ORDER BY slot) IS DISTINCT FROM slot - INTERVAL 5 MINUTE AS opens
    FROM slots
    WHERE errors >= 2 AND 5 * errors >= hits
)
SELECT start_at, max(slot) + INTERVAL 5 MINUTE AS end_at, sum(hits)::BIGINT AS hits, sum(errors)::BIGINT AS errors
FROM (SELECT *, max(slot) FILTER (opens) OVER (ORDER BY slot) AS start_at FROM bad_slots)
GROUP BY ALL
