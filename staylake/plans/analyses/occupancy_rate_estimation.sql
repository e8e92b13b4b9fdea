SELECT *, $percent2(booked_days, total_days) AS occupancy_rate
FROM (
    SELECT listing_id, count(*) FILTER (NOT available) AS booked_days, count(*) AS total_days
    FROM current_calendar
    GROUP BY listing_id)
ORDER BY occupancy_rate DESC, listing_id
LIMIT 100
