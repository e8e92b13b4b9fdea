SELECT *, $percent2(available_listings, total_listings) AS pct_available
FROM (
    SELECT calendar_date, count(*) AS total_listings, count(*) FILTER (available) AS available_listings
    FROM current_calendar
    GROUP BY calendar_date)
ORDER BY calendar_date NULLS FIRST
LIMIT 30
