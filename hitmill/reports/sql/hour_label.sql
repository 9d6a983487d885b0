SELECT hour, format('{}:00-{}:00', hour, hour + 1) AS hour_label, count(*) AS hits
FROM parsed_log
WHERE hour IS NOT NULL
GROUP BY ALL
