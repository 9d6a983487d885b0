WITH timed AS (
    SELECT row_number() OVER () AS row_no, *
    FROM requests
    WHERE url IS NOT NULL AND logged_at IS NOT NULL AND response_time IS NOT NULL
), routed AS (
    SELECT *
    FROM timed
    LEFT JOIN routes ON starts_with(url, url_prefix) AND valid_from <= logged_at
    QUALIFY row_number() OVER (
        PARTITION BY row_no ORDER BY length(url_prefix) DESC, valid_from DESC, route_id DESC
    ) = 1
)
SELECT
    coalesce(service_name, 'unrouted') AS service_name,
    logged_at::DATE AS log_date,
    count(*) AS hits,
    count(target_time) AS judged,
    count(*) FILTER (response_time <= target_time) AS met,
    met / nullif(judged, 0) AS met_share
FROM routed
GROUP BY 1, 2
