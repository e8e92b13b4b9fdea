WITH sightings AS (SELECT city, id, list(snapshot_date) AS seen FROM raw_listings GROUP BY city, id),
states AS (
    SELECT city, snapshot_date, previous_snapshot, list_min(seen) < snapshot_date AS known,
        list_contains(seen, snapshot_date) AS in_this, list_contains(seen, previous_snapshot) AS in_previous
    FROM sightings JOIN listing_snapshots USING (city)
    WHERE previous_snapshot IS NOT NULL)
SELECT city, snapshot_date, previous_snapshot,
    count(*) FILTER (in_this AND in_previous) AS kept,
    count(*) FILTER (in_this AND NOT known) AS added,
    count(*) FILTER (in_this AND known AND NOT in_previous) AS returned,
    count(*) FILTER (in_previous AND NOT in_this) AS removed
FROM states
GROUP BY city, snapshot_date, previous_snapshot
