WITH counts AS (
    SELECT hour, url, count(*) AS hits FROM parsed_log WHERE url IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
)
SELECT
    hour,
    (row_number() OVER (PARTITION BY hour ORDER BY hits DESC, url))::INTEGER AS place,
    url,
    hits,
    hits / sum(hits) OVER (PARTITION BY hour) AS share
FROM counts
QUALIFY place <= 10
