SELECT city, ((calendar_date - snapshot_date::DATE) // 7)::INTEGER AS weeks_ahead, count(*) AS nights,
    avg((NOT available)::INTEGER) AS booked_share,
    avg(price) FILTER (available AND price > 0) AS avg_open_price,
    count(*) FILTER (available AND adjusted_price > 0 AND adjusted_price < price) AS discounted_nights
FROM calendar WHERE available IS NOT NULL AND calendar_date >= snapshot_date::DATE
GROUP BY city, weeks_ahead
