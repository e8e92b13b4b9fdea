SELECT city, isodow(calendar_date)::INTEGER AS weekday, count(*) AS nights,
    avg((available IS TRUE)::INTEGER) AS open_share, avg(price) AS avg_price, avg(price / own_mean) AS relative_price
FROM (
    SELECT *, avg(price) OVER (PARTITION BY city, listing_id) AS own_mean
    FROM current_calendar WHERE calendar_date IS NOT NULL AND price > 0)
GROUP BY 1, 2
