WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY url, hour) AS hour_hits
    FROM parsed_log
    WHERE url IS NOT NULL AND hour IS NOT NULL
)
SELECT
    url,
    count(*) AS hits,
    count(DISTINCT ip) AS ips,
    count(*) FILTER (status = '200') AS status_200,
    count(*) FILTER (status = '400') AS status_400,
    count(*) FILTER (status = '404') AS status_404,
    avg(response_time) AS avg_time,
    first(hour ORDER BY hour_hits DESC, hour) AS peak_hour
FROM usable
GROUP BY ALL
