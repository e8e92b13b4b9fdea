WITH kept AS (
    SELECT city, id, min(room_type) AS room, min(price) AS rate,
        min($number(latitude)) AS lat, min($number(longitude)) AS lon
    FROM current_listings GROUP BY city, id HAVING rate > 0 AND abs(lat) <= 90 AND abs(lon) <= 180),
pairs AS (
    SELECT a.city, a.id, b.id AS comparable_id, b.rate / a.rate AS price_ratio,
        floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))::INTEGER
            AS distance_m
    FROM kept a JOIN kept b ON a.city = b.city AND a.room = b.room AND a.id <> b.id)
SELECT city, id,
    row_number() OVER (PARTITION BY city, id ORDER BY distance_m, comparable_id)::INTEGER AS neighbour_rank,
    comparable_id, distance_m, price_ratio
FROM pairs
WHERE distance_m <= 2000
QUALIFY neighbour_rank <= 5
