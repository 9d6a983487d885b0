WITH classed AS (
    SELECT
        isodow(logged_at)::INTEGER AS day_number,
        hour(logged_at)::INTEGER AS hour_number,
        if(regexp_full_match(status, '[1-5]\d\d'), status[1] || 'xx', 'other') AS class,
        ip,
        response_time
    FROM requests
    WHERE logged_at IS NOT NULL
)
SELECT
    coalesce(day_number, -1) AS weekday,
    coalesce(hour_number, -1) AS hour,
    coalesce(class, 'all') AS status_class,
    count(*) AS hits,
    count(DISTINCT ip) AS ips,
    avg(response_time) AS avg_time
FROM classed
GROUP BY CUBE (day_number, hour_number, class)
HAVING count(*) > 0
