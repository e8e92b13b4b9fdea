SELECT 'listings' AS dataset, city, snapshot_date, id AS key_id, NULL::VARCHAR AS key_date,
    count(*) AS copies, count(DISTINCT t) AS versions
FROM raw_listings t GROUP BY city, snapshot_date, id HAVING count(*) > 1
UNION ALL
SELECT 'calendar', city, snapshot_date, listing_id, date, count(*), count(DISTINCT t)
FROM raw_calendar t GROUP BY city, snapshot_date, listing_id, date HAVING count(*) > 1
UNION ALL
SELECT 'reviews', city, snapshot_date, id, NULL, count(*), count(DISTINCT t)
FROM raw_reviews t GROUP BY city, snapshot_date, id HAVING count(*) > 1
