WITH numbered AS (SELECT *, dense_rank() OVER (PARTITION BY city ORDER BY snapshot_date) AS position FROM calendar),
offers AS (
    SELECT city, snapshot_date, position, listing_id, calendar_date, min(price) FILTER (price > 0) AS asked
    FROM numbered WHERE calendar_date IS NOT NULL
    GROUP BY city, snapshot_date, position, listing_id, calendar_date HAVING bool_or(available) AND asked IS NOT NULL)
SELECT city, b.snapshot_date, count(DISTINCT listing_id) AS listings,
    count(DISTINCT listing_id) FILTER (b.asked <> a.asked) AS repricing_listings, count(*) AS compared_nights,
    count(*) FILTER (b.asked > a.asked) AS raised, count(*) FILTER (b.asked < a.asked) AS lowered,
    exp(avg(ln(b.asked / a.asked))) AS price_change
FROM offers a JOIN offers b USING (city, listing_id, calendar_date)
WHERE b.position = a.position + 1 GROUP BY city, b.snapshot_date
