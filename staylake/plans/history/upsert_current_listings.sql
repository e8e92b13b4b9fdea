SELECT city, id, host_id, room_type, price, last_scraped,
    min(snapshot_date) OVER listing AS first_snapshot, snapshot_date AS last_snapshot,
    count(DISTINCT snapshot_date) OVER listing AS snapshots_seen,
    snapshot_date = max(snapshot_date) OVER (PARTITION BY city) AS active
FROM listings
WINDOW listing AS (PARTITION BY city, id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, id
    ORDER BY snapshot_date DESC, last_scraped DESC NULLS LAST,
        price NULLS LAST, host_id NULLS LAST, room_type NULLS LAST)
