SELECT snapshot_date[1:7] AS snapshot_month, grouping(city, room_type, host_is_superhost)::INTEGER AS rollup_level,
    city, room_type, host_is_superhost,
    count(DISTINCT id) AS listings, count(DISTINCT host_id) AS hosts, avg(price) AS avg_price
FROM listings
GROUP BY snapshot_date[1:7], CUBE (city, room_type, host_is_superhost)
