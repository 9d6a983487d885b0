WITH weekly AS (
    SELECT url, date_trunc('week', logged_at)::DATE AS week_start, count(*) AS hits, avg(response_time) AS avg_time
    FROM requests
    WHERE url IS NOT NULL AND logged_at IS NOT NULL AND response_time IS NOT NULL
    GROUP BY ALL
)
SELECT weekly.*, earlier.avg_time AS previous_avg_time, weekly.avg_time / nullif(earlier.avg_time, 0) AS ratio
FROM weekly
LEFT JOIN weekly AS earlier ON earlier.url = weekly.url AND earlier.week_start = weekly.week_start - 7
