SELECT url, time_of_day FROM parsed_log WHERE url IS NOT NULL AND time_of_day IS NOT NULL
