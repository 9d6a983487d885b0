SELECT hour, status, count(*) AS hits
FROM parsed_log
WHERE hour IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
