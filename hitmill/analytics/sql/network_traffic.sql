WITH clients AS (
    SELECT ip, count(*) AS hits FROM requests WHERE ip IS NOT NULL GROUP BY ALL
), octets AS (
    SELECT address, [try_cast(octet AS BIGINT) FOR octet IN string_split(address, '.')] AS o
    FROM (SELECT ip AS address FROM clients UNION SELECT split_part(cidr, '/', 1) FROM networks)
    WHERE regexp_full_match(address, '\d{1,3}(\.\d{1,3}){3}')
), numbers AS (
    SELECT address, o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS number
    FROM octets
    WHERE list_max(o) <= 255
), blocks AS (
    SELECT
        networks.*,
        try_cast(regexp_extract(cidr, '^[^/]*/(\d{1,2})$', 1) AS INTEGER) AS bits,
        pow(2, 32 - bits)::BIGINT AS width,
        number - number % width AS lowest
    FROM networks
    JOIN numbers ON address = split_part(cidr, '/', 1)
    WHERE bits <= 32
), placed AS (
    SELECT network_id, cidr, owner_name, hits
    FROM clients
    LEFT JOIN numbers ON address = ip
    LEFT JOIN blocks ON number >= lowest AND number < lowest + width
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY bits DESC, network_id DESC) = 1
)
SELECT network_id, cidr, owner_name, sum(hits)::BIGINT AS hits, count(*) AS ips FROM placed GROUP BY ALL
