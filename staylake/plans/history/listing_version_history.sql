WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY snapshot_date) AS place FROM listing_snapshots),
states AS (
    SELECT city, snapshot_date, id, min(price) AS price, min(room_type) AS room_type, min(host_id) AS host_id
    FROM listings GROUP BY city, snapshot_date, id),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY city, id, price, room_type, host_id ORDER BY place) AS run
    FROM states JOIN numbered USING (city, snapshot_date))
SELECT city, id, min(snapshot_date) AS valid_from, last(next_snapshot ORDER BY place) AS valid_to,
    price, room_type, host_id
FROM runs
GROUP BY city, id, price, room_type, host_id, run
