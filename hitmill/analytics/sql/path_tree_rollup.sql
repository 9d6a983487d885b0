WITH paths AS (
    SELECT regexp_extract_all(regexp_extract(url, '^[^?#]*'), '[^/]+') AS pieces, response_time
    FROM requests
    WHERE url IS NOT NULL
)
SELECT
    coalesce(array_to_string(pieces[1:depth], '/'), '') AS prefix,
    depth::INTEGER AS depth,
    count(*) AS hits,
    count(*) FILTER (depth = len(pieces)) AS own_hits,
    avg(response_time) AS avg_time
FROM (SELECT *, unnest(range(len(pieces) + 1)) AS depth FROM paths)
GROUP BY ALL
