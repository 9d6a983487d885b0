WITH counts AS (
    SELECT url, time_of_day, epoch(time_of_day::TIME)::INTEGER AS second, count(*) AS hits
    FROM parsed_log
    WHERE url IS NOT NULL AND time_of_day IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT url, (second - back + 86400) % 86400 AS second, sum(hits)::BIGINT AS stretch
    FROM (SELECT *, unnest(range(60)) AS back FROM counts)
    GROUP BY ALL
)
SELECT
    url,
    first(time_of_day ORDER BY hits DESC, second) AS peak_second,
    max(hits) AS peak_hits,
    first(time_of_day ORDER BY stretch DESC, second) AS stretch_start,
    max(stretch) AS stretch_hits
FROM counts
JOIN stretches USING (url, second)
GROUP BY ALL
