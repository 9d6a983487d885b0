SELECT
    previous_url AS from_url,
    url AS to_url,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_url) AS share,
    avg(pause_micros) / 1e6 AS avg_gap_seconds
FROM page_views
WHERE continues_visit
GROUP BY previous_url, url
