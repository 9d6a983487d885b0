-- Every shipped line with its typed fields.
WITH captured AS (
    SELECT
        *,
        nullif(regexp_extract(line, '^(\d{1,3}(?:\.\d{1,3}){3}|[0-9A-Fa-f]*:[0-9A-Fa-f:.]+) ', 1), '') AS ip,
        regexp_extract(line, '^[^\[]*\[(\d{2}/\w{3}/\d{4}):', 1) AS date_text,
        nullif(regexp_extract(line, '^[^\[]*\[\d{2}/\w{3}/\d{4}:((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)', 1), '') AS time_of_day,
        nullif(regexp_extract(line, '^[^\[]*\[[^ \]]* ([+-](?:0\d|1[0-4])[0-5]\d)\]', 1), '') AS utc_offset,
        substr(nullif(regexp_extract(line, '^[^"]*"[A-Z]+ (?:https?://[^/ "]+)?(/[^ "]*)', 1), ''), 2) AS url,
        nullif(regexp_extract(line, '^[^"]*"[^"]*" (?:[A-Z]+ )?(\d{3})(?: |$)', 1), '') AS status,
        try_cast(regexp_extract(line, '^[^"]*"[^"]*" (?:[A-Z]+ )?\d{3} (?:\d+|-) (\d+)', 1) AS BIGINT) AS response_time
    FROM access_log
)
SELECT
    * EXCLUDE (date_text),
    CASE
        WHEN strftime(try_strptime(date_text, '%d/%b/%Y'), '%d/%b/%Y') = date_text AND date_text NOT LIKE '%/0000'
        THEN try_strptime(date_text, '%d/%b/%Y')::DATE
    END AS log_date,
    left(time_of_day, 2)::INTEGER AS hour
FROM captured
