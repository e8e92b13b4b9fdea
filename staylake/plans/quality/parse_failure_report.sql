WITH cells AS (
    SELECT 'listings' AS dataset, city, snapshot_date, column_name, cell
    FROM raw_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        accommodates, beds, number_of_reviews, minimum_nights, maximum_nights,
        bathrooms, bedrooms, review_scores_rating, reviews_per_month,
        last_scraped, host_since, first_review, last_review, price))
    UNION ALL
    SELECT 'calendar', city, snapshot_date, column_name, cell
    FROM raw_calendar UNPIVOT INCLUDE NULLS (cell FOR column_name IN (date, price, adjusted_price))
    UNION ALL
    SELECT 'reviews', city, snapshot_date, 'date', date FROM raw_reviews)
SELECT dataset, city, snapshot_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(cell) FILTER (CASE
        WHEN column_name IN ('price', 'adjusted_price') THEN $price(cell) IS NULL
        WHEN column_name IN ('date', 'last_scraped', 'host_since', 'first_review', 'last_review')
            THEN $date(cell) IS NULL
        WHEN column_name IN ('bathrooms', 'bedrooms', 'review_scores_rating', 'reviews_per_month')
            THEN $number(cell) IS NULL
        ELSE $whole(cell) IS NULL END) AS unreadable_count
FROM cells
GROUP BY dataset, city, snapshot_date, column_name
