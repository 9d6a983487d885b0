WITH stems AS (
    SELECT DISTINCT url, left(regexp_replace(replace(url, '/', '-'), '[^A-Za-z0-9._-]', '_', 'g'), 200) AS stem
    FROM requests
    WHERE url IS NOT NULL
), named AS (
    SELECT url, if(left(stem, 1) IN ('', '.', '_'), 'k', '') || stem || '.txt' AS file FROM stems
)
SELECT
    url,
    file,
    count(*) OVER (PARTITION BY file) AS urls_in_file,
    row_number() OVER (PARTITION BY file ORDER BY url) - 1 AS block_no
FROM named
