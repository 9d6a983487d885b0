WITH combined AS (
    SELECT
        log_date + time_of_day::TIME - to_minutes(
            if(utc_offset[1] = '-', -1, 1) * (utc_offset[2:3]::INTEGER * 60 + utc_offset[4:5]::INTEGER)
        ) AS moment,
        ip,
        status,
        response_time
    FROM (SELECT DISTINCT * FROM parsed_log)
    UNION ALL
    SELECT logged_at, ip, status, response_time FROM (SELECT DISTINCT * FROM requests)
)
SELECT
    date_trunc('hour', moment) AS hour_start,
    count(*) AS hits,
    count(DISTINCT ip) AS ips,
    count(*) FILTER (starts_with(status, '5')) AS errors,
    avg(response_time) AS avg_time
FROM combined
WHERE moment IS NOT NULL
GROUP BY ALL
