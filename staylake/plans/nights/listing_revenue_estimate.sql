WITH nights AS (
    SELECT city, listing_id, NOT bool_or(available) AS booked,
        coalesce(min(adjusted_price) FILTER (adjusted_price > 0), min(price) FILTER (price > 0)) AS rate
    FROM current_calendar WHERE calendar_date IS NOT NULL GROUP BY city, listing_id, calendar_date)
SELECT city, listing_id, count(*) AS nights, count(*) FILTER (booked) AS booked_nights,
    count(*) FILTER (booked) / count(*) AS occupancy,
    coalesce(sum(rate) FILTER (booked), 0) AS revenue, avg(rate) FILTER (booked) AS avg_booked_rate
FROM nights
GROUP BY city, listing_id
