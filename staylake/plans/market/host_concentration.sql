WITH owners AS (
    SELECT city, snapshot_date, id, min(host_id) AS host_id FROM raw_listings WHERE host_id IS NOT NULL GROUP BY ALL),
portfolios AS (
    SELECT city, snapshot_date, count(*) AS size,
        count(*) / sum(count(*)) OVER (PARTITION BY city, snapshot_date) AS share,
        row_number() OVER (PARTITION BY city, snapshot_date ORDER BY count(*) DESC) AS place
    FROM owners GROUP BY city, snapshot_date, host_id)
SELECT city, snapshot_date, sum(size)::BIGINT AS listings, count(*) AS hosts,
    coalesce(sum(share) FILTER (size >= 2), 0) AS multi_listing_share,
    sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS hhi
FROM portfolios
GROUP BY city, snapshot_date
