WITH homes AS (
    SELECT city, snapshot_date, id AS listing_id,
        min(neighbourhood_cleansed) AS area, min(host_id) AS host_id, min(price) AS price
    FROM current_listings GROUP BY city, snapshot_date, id)
SELECT city, area AS neighbourhood_cleansed, count(*) AS listings, count(DISTINCT host_id) AS hosts,
    median(price) AS median_price,
    (SELECT avg((available IS FALSE)::INTEGER)
     FROM calendar JOIN homes h USING (city, snapshot_date, listing_id)
     WHERE h.city = homes.city AND h.area IS NOT DISTINCT FROM homes.area) AS occupancy,
    (SELECT count(DISTINCT id)
     FROM reviews JOIN homes h USING (city, snapshot_date, listing_id)
     WHERE h.city = homes.city AND h.area IS NOT DISTINCT FROM homes.area
         AND review_date >= DATE '2024-05-01') AS recent_reviews
FROM homes
GROUP BY city, area
