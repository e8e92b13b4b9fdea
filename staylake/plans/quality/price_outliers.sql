WITH priced AS (
    SELECT city, id, min(room_type) AS room_type, min(price)::DECIMAL(30, 8) AS price
    FROM current_listings GROUP BY city, id HAVING min(price) > 0 AND min(room_type) IS NOT NULL),
quartiles AS (
    SELECT city, room_type,
        list(price ORDER BY price)[(count(*) + 3) // 4] AS first_quartile,
        list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS third_quartile,
        third_quartile + 3 * (third_quartile - first_quartile) AS fence
    FROM priced GROUP BY city, room_type)
SELECT city, id, room_type, price::DOUBLE AS price, first_quartile::DOUBLE AS q1, third_quartile::DOUBLE AS q3,
    fence::DOUBLE AS upper_fence, priced.price > fence AS is_outlier
FROM priced JOIN quartiles USING (city, room_type)
