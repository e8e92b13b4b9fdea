WITH states AS (
    SELECT city, host_id, snapshot_date, max(host_is_superhost) AS badge, count(DISTINCT id) AS listings
    FROM raw_listings
    WHERE host_id IS NOT NULL AND host_is_superhost IN ('t', 'f')
    GROUP BY city, host_id, snapshot_date)
SELECT later.city, later.host_id, later.snapshot_date, earlier.snapshot_date AS previous_snapshot,
    CASE later.badge WHEN 't' THEN 'gained' ELSE 'lost' END AS transition, later.listings
FROM states later
ASOF JOIN states earlier
    ON later.city = earlier.city AND later.host_id = earlier.host_id AND later.snapshot_date > earlier.snapshot_date
WHERE later.badge <> earlier.badge
