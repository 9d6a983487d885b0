SELECT url, count(*) AS hits
FROM parsed_log
WHERE url IS NOT NULL AND time_of_day IS NOT NULL
GROUP BY ALL
