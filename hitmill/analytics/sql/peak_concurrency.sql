WITH events AS (
    SELECT
        server_name,
        epoch_us(logged_at) + unnest([0, response_time::HUGEINT * 1000]) AS instant,
        unnest([1, -1]) AS change
    FROM (SELECT DISTINCT * FROM requests WHERE logged_at IS NOT NULL AND response_time > 0)
), levels AS (
    SELECT
        server_name,
        instant,
        sum(sum(change)) OVER in_order AS in_flight,
        lead(instant) OVER in_order - instant AS lasting
    FROM events
    GROUP BY server_name, instant
    WINDOW in_order AS (PARTITION BY server_name ORDER BY instant)
)
SELECT
    server_name,
    max(in_flight)::BIGINT AS peak,
    make_timestamp(first(instant ORDER BY in_flight DESC, instant)::BIGINT) AS peak_at,
    sum(lasting) FILTER (in_flight > 0) / 1e6 AS busy_seconds
FROM levels
GROUP BY ALL
