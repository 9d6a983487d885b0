WITH stems AS (
    SELECT DISTINCT ip, left(regexp_replace(replace(ip, '/', '-'), '[^A-Za-z0-9._-]', '_', 'g'), 200) AS stem
    FROM requests
    WHERE ip IS NOT NULL
)
SELECT ip, if(left(stem, 1) IN ('', '.', '_'), 'k', '') || stem || '.txt' AS file FROM stems
