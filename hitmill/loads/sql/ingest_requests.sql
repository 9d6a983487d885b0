WITH checked AS (
    SELECT DISTINCT
        *,
        CASE
            WHEN line IS NULL OR trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN time_of_day IS NULL THEN 'no_time'
            WHEN log_date IS NULL THEN 'no_date'
            WHEN ip IS NULL AND url IS NULL AND status IS NULL THEN 'no_request'
            ELSE 'loaded'
        END AS outcome
    FROM parsed_log
)
SELECT line_id, outcome, log_date, time_of_day, ip, url, status, response_time
FROM checked
WHERE outcome = 'loaded'
UNION ALL BY NAME
SELECT line_id, outcome FROM checked WHERE outcome <> 'loaded'
