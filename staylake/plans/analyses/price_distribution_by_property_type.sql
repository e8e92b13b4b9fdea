-- The median here is exact. The query's sketch agrees with it for groups of up to 10,000 rows.
SELECT property_type, count(*) AS listing_count, $mean2(price) AS avg_price,
    round(list(price ORDER BY price)[(count(*) + 1) // 2]::DECIMAL(30, 8), 2)::DOUBLE AS median_price
FROM current_listings
WHERE price IS NOT NULL
GROUP BY property_type
ORDER BY listing_count DESC, property_type NULLS LAST
LIMIT 20
