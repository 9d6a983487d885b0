WITH matched AS (
    SELECT
        *,
        regexp_extract(line, '(?s)\d{4}:(\d{2}).*?".*?(\d+) ', ['hour', 'status']) AS s,
        regexp_extract(line, '(?s)(\d{3}\.\d{2}\.\d{2}\.\d{2}).*?:(\d{2})', ['ip', 'hour']) AS i,
        regexp_extract(line, '(?s):(\d{2}:\d{2}:\d{2}).*?/(.*?/.*?/.*?) ', ['time_of_day', 'url']) AS u,
        regexp_extract(line, '(?s):(\d{2}).*?/(.*?) .*?\d{3} \d+ (\d+)', ['hour', 'url', 'response_time']) AS l
    FROM parsed_log
), compared (report, loose, strict, agree) AS (
    SELECT 'status', s.hour <> '', hour IS NOT NULL AND status IS NOT NULL,
        try_cast(s.hour AS INTEGER) = hour AND s.status = status
    FROM matched
    UNION ALL
    SELECT 'ip', i.hour <> '', hour IS NOT NULL AND ip IS NOT NULL,
        try_cast(i.hour AS INTEGER) = hour AND i.ip = ip
    FROM matched
    UNION ALL
    SELECT 'url', u.time_of_day <> '', time_of_day IS NOT NULL AND url IS NOT NULL,
        u.time_of_day = time_of_day AND u.url = url
    FROM matched
    UNION ALL
    SELECT 'latency', l.hour <> '', hour IS NOT NULL AND url IS NOT NULL AND response_time IS NOT NULL,
        try_cast(l.hour AS INTEGER) = hour AND l.url = url AND try_cast(l.response_time AS BIGINT) = response_time
    FROM matched
)
SELECT
    report,
    CASE
        WHEN loose AND strict THEN if(agree, 'same', 'different')
        WHEN loose THEN 'loose_only'
        WHEN strict THEN 'strict_only'
        ELSE 'neither'
    END AS verdict,
    count(*) AS line_count
FROM compared
GROUP BY ALL
