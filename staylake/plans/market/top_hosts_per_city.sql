WITH owners AS (
    SELECT city, snapshot_date, id AS listing_id, min(host_id) AS host_id
    FROM current_listings WHERE host_id IS NOT NULL GROUP BY ALL),
booked AS (
    SELECT city, snapshot_date, listing_id, min(price) FILTER (price > 0)::DECIMAL(30, 8) AS rate
    FROM calendar WHERE calendar_date IS NOT NULL
    GROUP BY city, snapshot_date, listing_id, calendar_date HAVING NOT bool_or(available)),
hosts AS (
    SELECT city, host_id, count(DISTINCT listing_id) AS listings, round(coalesce(sum(rate), 0), 2)::DOUBLE AS revenue
    FROM owners LEFT JOIN booked USING (city, snapshot_date, listing_id)
    GROUP BY city, host_id)
SELECT city, host_id, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, host_id)::INTEGER AS host_rank,
    listings, revenue
FROM hosts
QUALIFY host_rank <= 10
