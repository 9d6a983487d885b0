SELECT line_id, ip, log_date, time_of_day, hour, utc_offset, url, status, response_time
FROM parsed_log
