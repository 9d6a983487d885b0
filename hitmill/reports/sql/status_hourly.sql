SELECT
    hours.hour::INTEGER AS hour,
    format('{}:00-{}:00', hours.hour, hours.hour + 1) AS hour_label,
    count(*) FILTER (status = '200') AS status_200,
    count(*) FILTER (status = '400') AS status_400,
    count(*) FILTER (status = '404') AS status_404
FROM range(24) AS hours (hour)
LEFT JOIN parsed_log USING (hour)
GROUP BY hours.hour
