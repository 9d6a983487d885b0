WITH RECURSIVE probes AS (
    SELECT DISTINCT ip, url
    FROM requests
    WHERE ip IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
    WINDOW client AS (PARTITION BY ip)
    QUALIFY status = '404' AND 2 * count(*) FILTER (status = '404') OVER client >= count(*) OVER client
), links AS (
    SELECT DISTINCT one.ip, other.ip AS peer FROM probes AS one JOIN probes AS other USING (url)
), reachable AS (
    SELECT ip, peer FROM links
    UNION
    SELECT reachable.ip, links.peer FROM reachable JOIN links ON links.ip = reachable.peer
)
SELECT ip, min(peer) AS group_ip, count(*) AS group_size, missing_urls
FROM reachable
JOIN (SELECT ip, count(*) AS missing_urls FROM probes GROUP BY ALL) USING (ip)
GROUP BY ALL
