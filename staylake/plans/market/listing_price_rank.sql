SELECT city, snapshot_date, id, price,
    rank() OVER (PARTITION BY city, snapshot_date ORDER BY price DESC) AS city_rank,
    cume_dist() OVER (PARTITION BY city, snapshot_date ORDER BY price) AS city_percentile,
    CASE WHEN area IS NOT NULL THEN cume_dist() OVER (PARTITION BY city, snapshot_date, area ORDER BY price) END
        AS neighbourhood_percentile
FROM (
    SELECT city, snapshot_date, id, min(price) AS price, min(neighbourhood_cleansed) AS area
    FROM listings GROUP BY ALL)
WHERE price > 0
