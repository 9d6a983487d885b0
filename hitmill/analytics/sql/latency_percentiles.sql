WITH sorted AS (
    SELECT url, count(*) AS hits, list(response_time ORDER BY response_time) AS times
    FROM requests
    WHERE url IS NOT NULL AND response_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    url,
    hits,
    times[1] AS min_time,
    times[(50 * hits + 99) // 100] AS p50,
    times[(90 * hits + 99) // 100] AS p90,
    times[(99 * hits + 99) // 100] AS p99,
    times[hits] AS max_time
FROM sorted
