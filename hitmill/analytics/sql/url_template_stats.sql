WITH parts AS (
    SELECT
        url,
        response_time,
        [
            if(regexp_full_match(piece, '\d+'), '{id}', piece)
            FOR piece IN string_split(regexp_extract(url, '^[^?#]*'), '/')
        ] AS pieces,
        [
            split_part(pair, '=', 1)
            FOR pair IN string_split(regexp_extract(url, '^[^?#]*\??([^#]*)', 1), '&')
            IF split_part(pair, '=', 1) <> ''
        ] AS names
    FROM parsed_log
    WHERE url IS NOT NULL
)
SELECT
    array_to_string(pieces, '/')
        || if(len(names) > 0, '?' || array_to_string(list_sort(list_distinct(names)), '&'), '') AS template,
    count(*) AS hits,
    count(DISTINCT url) AS urls,
    avg(response_time) AS avg_time
FROM parts
GROUP BY ALL
