WITH sides AS (
    SELECT city, neighbourhood_cleansed, room_type, host_is_superhost, count(*) AS n, avg(price) AS mean_price
    FROM current_listings
    WHERE price > 0 AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
        AND host_is_superhost IN ('t', 'f')
    GROUP BY ALL),
matched AS (
    SELECT city, t.n AS with_badge, f.n AS without_badge, t.mean_price / f.mean_price AS ratio
    FROM sides t JOIN sides f USING (city, neighbourhood_cleansed, room_type)
    WHERE t.host_is_superhost = 't' AND f.host_is_superhost = 'f')
SELECT city, count(ratio) AS strata, coalesce(sum(with_badge), 0)::BIGINT AS superhost_rows,
    coalesce(sum(without_badge), 0)::BIGINT AS other_rows, sum(ratio * with_badge) / sum(with_badge) AS price_ratio
FROM (SELECT DISTINCT city FROM sides) LEFT JOIN matched USING (city)
GROUP BY city
