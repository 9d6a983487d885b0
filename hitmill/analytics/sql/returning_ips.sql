WITH sightings AS (
    SELECT ip, log_date, min(log_date) OVER (PARTITION BY ip) AS first_date
    FROM parsed_log
    WHERE ip IS NOT NULL AND log_date IS NOT NULL
), cohorts AS (
    SELECT first_date, count(DISTINCT ip) AS members FROM sightings GROUP BY ALL
)
SELECT
    first_date,
    (log_date - first_date)::INTEGER AS days_later,
    count(DISTINCT ip) AS ips,
    count(DISTINCT ip) / any_value(members) AS share
FROM sightings
JOIN cohorts USING (first_date)
GROUP BY ALL
