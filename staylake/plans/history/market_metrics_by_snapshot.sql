SELECT city, snapshot_date, count(DISTINCT id) AS total_listings, count(DISTINCT host_id) AS unique_hosts,
    count(DISTINCT neighbourhood_cleansed) AS unique_neighbourhoods,
    avg(price) AS avg_price, median(price) AS median_price,
    count(DISTINCT id) - lag(count(DISTINCT id)) OVER (PARTITION BY city ORDER BY snapshot_date) AS listings_change
FROM listings
GROUP BY city, snapshot_date
