WITH open_nights AS (
    SELECT city, listing_id, calendar_date, min(price)::DECIMAL(30, 8) AS price,
        min($whole(minimum_nights)) AS shortest, min($whole(maximum_nights)) AS longest
    FROM current_calendar WHERE calendar_date IS NOT NULL
    GROUP BY city, listing_id, calendar_date HAVING bool_or(available) AND min(price) > 0),
weeks AS (
    SELECT *, round(sum(price) OVER week, 2)::DOUBLE AS total
    FROM open_nights
    WINDOW week AS (
        PARTITION BY city, listing_id ORDER BY calendar_date RANGE BETWEEN CURRENT ROW AND INTERVAL 6 DAYS FOLLOWING)
    QUALIFY count(*) OVER week = 7 AND coalesce(shortest, 7) <= 7 AND coalesce(longest, 7) >= 7)
SELECT city, listing_id, count(*) AS stays, min(total) AS cheapest_total,
    first(calendar_date ORDER BY total, calendar_date) AS check_in
FROM weeks
GROUP BY city, listing_id
