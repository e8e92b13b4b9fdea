SELECT city, snapshot_date, listing_id, CASE WHEN l.n IS NULL THEN 'no_listing' ELSE 'no_calendar' END AS problem,
    coalesce(l.n, 0) AS listing_rows, coalesce(c.n, 0) AS calendar_rows, coalesce(r.n, 0) AS review_rows
FROM (SELECT city, snapshot_date, id AS listing_id, count(*) AS n FROM raw_listings GROUP BY ALL) l
FULL JOIN (SELECT city, snapshot_date, listing_id, count(*) AS n FROM raw_calendar GROUP BY ALL) c
    USING (city, snapshot_date, listing_id)
FULL JOIN (SELECT city, snapshot_date, listing_id, count(*) AS n FROM raw_reviews GROUP BY ALL) r
    USING (city, snapshot_date, listing_id)
WHERE l.n IS NULL OR c.n IS NULL
