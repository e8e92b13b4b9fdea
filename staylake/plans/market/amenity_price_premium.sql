WITH compared AS (
    SELECT ln(price) - avg(ln(price)) OVER (PARTITION BY city, room_type) AS log_relative,
        CASE WHEN json_valid(amenities) THEN list_distinct(from_json(amenities, '["VARCHAR"]')) END AS names
    FROM current_listings
    WHERE price > 0 AND room_type IS NOT NULL)
SELECT amenity, count(*) AS listings, exp(avg(log_relative)) AS price_factor
FROM (SELECT log_relative, unnest(names) AS amenity FROM compared)
GROUP BY amenity
