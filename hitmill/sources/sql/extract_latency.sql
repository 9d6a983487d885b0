SELECT url, hour, response_time
FROM parsed_log
WHERE url IS NOT NULL AND hour IS NOT NULL AND response_time IS NOT NULL
