SELECT count(DISTINCT id) AS total_listings,
    $mean2(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
    count(DISTINCT room_type) AS unique_room_types,
    count(DISTINCT neighbourhood_cleansed) AS unique_neighbourhoods,
    count(DISTINCT host_id) AS unique_hosts
FROM current_listings
