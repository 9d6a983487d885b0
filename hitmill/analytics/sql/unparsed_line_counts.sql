WITH verdicts AS (
    SELECT
        server_name,
        line_id,
        unnest(['status', 'ip', 'url', 'latency']) AS report,
        hour IS NOT NULL AND unnest([
            status IS NOT NULL, ip IS NOT NULL, url IS NOT NULL, url IS NOT NULL AND response_time IS NOT NULL
        ]) AS usable
    FROM parsed_log
)
SELECT
    server_name,
    report,
    count(*) FILTER (usable) AS accepted,
    count(*) FILTER (NOT usable) AS dropped,
    min(line_id) FILTER (NOT usable) AS first_dropped_id
FROM verdicts
GROUP BY ALL
