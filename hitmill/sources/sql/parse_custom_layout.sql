WITH pairs AS (
    SELECT line_id, string_split(line, ' ') AS pairs FROM access_log WHERE starts_with(line, 'time=')
), first_values AS (
    SELECT
        line_id,
        [pair[8:] FOR pair IN pairs IF starts_with(pair, 'client=')][1] AS client,
        [pair[6:] FOR pair IN pairs IF starts_with(pair, 'time=')][1] AS moment,
        [pair[6:] FOR pair IN pairs IF starts_with(pair, 'path=')][1] AS path,
        [pair[6:] FOR pair IN pairs IF starts_with(pair, 'code=')][1] AS code,
        [pair[6:] FOR pair IN pairs IF starts_with(pair, 'took=')][1] AS took
    FROM pairs
)
SELECT
    line_id,
    nullif(client, '') AS ip,
    nullif(regexp_extract(moment, '^[^T]*T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)$', 1), '') AS time_of_day,
    left(time_of_day, 2)::INTEGER AS hour,
    CASE WHEN starts_with(path, '/') THEN substr(path, 2) END AS url,
    CASE WHEN regexp_full_match(code, '\d{3}') THEN code END AS status,
    CASE WHEN regexp_full_match(took, '\d+') THEN try_cast(took AS BIGINT) END AS response_time
FROM first_values
