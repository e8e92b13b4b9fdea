SELECT neighbourhood_cleansed, count(*) AS total_listings,
    $mean2(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM current_listings
WHERE price IS NOT NULL
GROUP BY neighbourhood_cleansed
ORDER BY avg_price DESC, neighbourhood_cleansed NULLS LAST
LIMIT 20
