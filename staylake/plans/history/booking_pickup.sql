WITH nights AS (
    SELECT city, snapshot_date, listing_id, calendar_date, bool_or(available) AS is_open, min(price) AS price,
        dense_rank() OVER (PARTITION BY city ORDER BY snapshot_date) AS place
    FROM calendar GROUP BY city, snapshot_date, listing_id, calendar_date)
SELECT city, later.snapshot_date, count(*) AS compared_nights,
    count(*) FILTER (earlier.is_open AND NOT later.is_open) AS newly_booked,
    count(*) FILTER (NOT earlier.is_open AND later.is_open) AS reopened,
    coalesce(sum(earlier.price) FILTER (earlier.is_open AND NOT later.is_open), 0) AS pickup_revenue
FROM nights earlier JOIN nights later USING (city, listing_id, calendar_date)
WHERE later.place = earlier.place + 1 AND earlier.is_open IS NOT NULL AND later.is_open IS NOT NULL
GROUP BY city, later.snapshot_date
