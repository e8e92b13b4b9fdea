WITH levels AS (
    SELECT city, snapshot_date, listing_id, avg(ln(price)) AS level FROM calendar
    WHERE price > 0 AND listing_id IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT city, snapshot_date AS later, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT city, snapshot_date FROM levels) QUALIFY earlier IS NOT NULL),
changes AS (
    SELECT p.city, later, earlier, count(a.level) AS n, avg(b.level - a.level) AS mean,
        2 * sqrt(var_pop(b.level - a.level) * n + 0.04) / n AS margin
    FROM pairs p JOIN levels b ON b.city = p.city AND b.snapshot_date = later
    LEFT JOIN levels a ON a.city = p.city AND a.snapshot_date = earlier AND a.listing_id = b.listing_id
    GROUP BY p.city, later, earlier)
SELECT city, later AS snapshot_date, earlier AS previous_snapshot, n AS matched_listings, exp(mean) AS level_change,
    exp(margin) AS uncertainty,
    CASE WHEN n = 0 THEN 'unmatched' WHEN abs(mean) - margin >= ln(1.5) THEN 'broken'
         WHEN abs(mean) - margin >= ln(1.1) THEN 'moved' ELSE 'stable' END AS status
FROM changes
