WITH totals AS (
    SELECT url, count(*) AS hits, sum(response_time) AS used
    FROM requests
    WHERE url IS NOT NULL AND response_time >= 0
    GROUP BY ALL
)
SELECT
    url,
    row_number() OVER ranking AS place,
    hits,
    try_cast(used AS BIGINT) AS total_time,
    used / nullif(sum(used) OVER (), 0) AS share,
    sum(used) OVER ranking / nullif(sum(used) OVER (), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY used DESC, url)
