SELECT city, month(calendar_date)::INTEGER AS month, $mean2(price) AS average_price
FROM current_calendar
WHERE available AND price IS NOT NULL
GROUP BY 1, 2
