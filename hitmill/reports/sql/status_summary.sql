WITH observed AS (
    SELECT status, count(*) AS n
    FROM requests
    WHERE status IS NOT NULL AND logged_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    status,
    coalesce(n, 0) AS hits,
    codes.status IS NOT NULL AS listed,
    hits / sum(n) OVER () AS share
FROM observed
FULL JOIN (VALUES ('200'), ('400'), ('404'), ('410')) AS codes (status) USING (status)
