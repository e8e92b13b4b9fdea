SELECT city, listing_id, calendar_date, bool_or(available) AS available, min(price) AS price,
    snapshot_date AS last_snapshot
FROM calendar
WHERE calendar_date IS NOT NULL
GROUP BY city, listing_id, calendar_date, snapshot_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY city, listing_id, calendar_date)
