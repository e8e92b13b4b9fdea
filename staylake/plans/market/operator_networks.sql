WITH RECURSIVE claims AS (
    SELECT host_id, 'listing ' || id AS claim FROM raw_listings WHERE host_id IS NOT NULL
    UNION
    SELECT host_id,
        'licence ' || translate(trim(license, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM raw_listings WHERE host_id IS NOT NULL AND regexp_matches(license, '[0-9]')),
reached (host_id, origin) AS (
    SELECT host_id, host_id FROM claims
    UNION
    SELECT other.host_id, origin FROM reached JOIN claims own USING (host_id) JOIN claims other USING (claim)),
networks AS (SELECT host_id, min(origin) AS network_id FROM reached GROUP BY host_id)
SELECT DISTINCT host_id, network_id,
    count(DISTINCT host_id) OVER (PARTITION BY network_id) AS network_hosts,
    count(DISTINCT id) OVER (PARTITION BY network_id) AS network_listings
FROM networks JOIN raw_listings USING (host_id)
