SELECT line_id, ip, time_of_day, hour, url, status, response_time
FROM parsed_log
WHERE ip IS NOT NULL AND time_of_day IS NOT NULL AND url IS NOT NULL
    AND status IS NOT NULL AND response_time IS NOT NULL
