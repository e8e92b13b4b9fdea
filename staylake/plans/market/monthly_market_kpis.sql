SELECT city, snapshot_date, room_type, date_trunc('month', calendar_date)::DATE AS stay_month,
    count(*) AS nights, avg((NOT available)::INTEGER) AS occupancy,
    avg(price) FILTER (NOT available) AS avg_daily_rate,
    avg(CASE WHEN available THEN 0 ELSE price END) AS revenue_per_night
FROM calendar
LEFT JOIN (SELECT city, snapshot_date, id AS listing_id, min(room_type) AS room_type FROM listings GROUP BY ALL)
    USING (city, snapshot_date, listing_id)
WHERE calendar_date IS NOT NULL AND available IS NOT NULL AND price > 0
GROUP BY 1, 2, 3, 4
