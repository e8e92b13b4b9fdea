WITH prices AS (
    SELECT city, id, snapshot_date, min(price)::DECIMAL(30, 8) AS price FROM listings WHERE price > 0 GROUP BY ALL)
SELECT later.city, later.id, later.snapshot_date, earlier.snapshot_date AS previous_snapshot,
    earlier.price::DOUBLE AS previous_price, later.price::DOUBLE AS price
FROM prices later
ASOF JOIN prices earlier
    ON later.city = earlier.city AND later.id = earlier.id AND later.snapshot_date > earlier.snapshot_date
WHERE later.price > 1.25 * earlier.price OR later.price < 0.75 * earlier.price
