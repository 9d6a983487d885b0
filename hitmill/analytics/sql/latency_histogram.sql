WITH bounds AS (
    SELECT 0 AS bucket_from UNION ALL SELECT (1::HUGEINT << unnest(range(63)))::BIGINT
), counts AS (
    SELECT hour, bucket_from, count(*) AS hits
    FROM parsed_log
    ASOF JOIN bounds ON response_time >= bucket_from
    WHERE hour IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(hits) OVER (PARTITION BY hour ORDER BY bucket_from) / sum(hits) OVER (PARTITION BY hour) AS cumulative_share
FROM counts
