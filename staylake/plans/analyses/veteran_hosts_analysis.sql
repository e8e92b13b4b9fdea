SELECT host_id, host_name, count(*) AS total_listings, min(host_since) AS first_listing_date
FROM current_listings
WHERE host_since IS NOT NULL
GROUP BY host_id, host_name
