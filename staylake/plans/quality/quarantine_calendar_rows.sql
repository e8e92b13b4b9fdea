SELECT listing_id, date, available, price, city, snapshot_date,
    CASE WHEN $date(date) IS NULL THEN 'bad_date'
         WHEN coalesce(available, '') NOT IN ('t', 'T', 'f', 'F') THEN 'bad_flag'
         WHEN price IS NOT NULL AND ($price(price) > 0) IS NOT TRUE THEN 'bad_price'
         WHEN NOT EXISTS (
             SELECT 1 FROM raw_listings l
             WHERE l.id = c.listing_id AND l.city = c.city AND l.snapshot_date = c.snapshot_date)
         THEN 'unknown_listing' END AS reason
FROM raw_calendar c
WHERE reason IS NOT NULL
