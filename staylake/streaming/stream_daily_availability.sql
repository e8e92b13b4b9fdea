SELECT *, $percent2(available_listings, total_listings) AS pct_available
FROM (
    SELECT city, snapshot_date, calendar_date,
        count(*) AS total_listings, count(*) FILTER (available) AS available_listings
    FROM calendar WHERE calendar_date IS NOT NULL
    GROUP BY city, snapshot_date, calendar_date)
