WITH prices AS (SELECT city, snapshot_date, id, min(price) AS price FROM listings WHERE price > 0 GROUP BY ALL),
links AS (
    SELECT s.city, s.snapshot_date, count(earlier.id) AS matched_listings,
        coalesce(geomean(later.price / earlier.price), 1) AS link
    FROM listing_snapshots s
    LEFT JOIN prices later ON later.city = s.city AND later.snapshot_date = s.snapshot_date
    LEFT JOIN prices earlier
        ON earlier.city = s.city AND earlier.snapshot_date = s.previous_snapshot AND earlier.id = later.id
    GROUP BY s.city, s.snapshot_date)
SELECT *, 100 * product(link) OVER (PARTITION BY city ORDER BY snapshot_date) AS price_index FROM links
