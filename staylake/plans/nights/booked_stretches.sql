WITH booked AS (
    SELECT city, listing_id, calendar_date, min(price) AS price
    FROM current_calendar WHERE calendar_date IS NOT NULL GROUP BY ALL HAVING NOT bool_or(available)),
starts AS (
    SELECT city, listing_id, calendar_date FROM booked
    EXCEPT
    SELECT city, listing_id, calendar_date + 1 FROM booked)
SELECT b.city, b.listing_id, s.calendar_date AS first_night, max(b.calendar_date) AS last_night,
    count(*)::INTEGER AS nights, sum(price) AS price_sum
FROM booked b
ASOF JOIN starts s ON b.city = s.city AND b.listing_id = s.listing_id AND b.calendar_date >= s.calendar_date
GROUP BY b.city, b.listing_id, s.calendar_date
