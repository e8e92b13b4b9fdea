SELECT 'price_by_room_type_neighbourhood' AS analysis,
    least(50, count(DISTINCT (room_type, neighbourhood_cleansed))) AS row_count
FROM current_listings l
JOIN calendar c ON c.listing_id = l.id AND c.city = l.city AND c.snapshot_date = l.snapshot_date
WHERE c.price > 0 AND room_type IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
UNION ALL SELECT 'daily_availability', least(30, count(DISTINCT [calendar_date])) FROM current_calendar
UNION ALL SELECT 'top_listings_by_reviews', least(10, count(*)) FROM current_listings
UNION ALL SELECT 'superhost_impact', count(DISTINCT host_is_superhost)
    FROM current_listings WHERE host_is_superhost IN ('t', 'f')
UNION ALL SELECT 'occupancy_rate_estimation', least(100, count(DISTINCT listing_id)) FROM current_calendar
UNION ALL SELECT 'most_reviewed_hosts', least(10, count(DISTINCT (host_id, host_name))) FROM current_listings
UNION ALL SELECT 'price_distribution_by_property_type', least(20, count(DISTINCT [property_type]))
    FROM current_listings WHERE price IS NOT NULL
UNION ALL SELECT 'listings_without_recent_reviews', least(100, count(*))
    FROM current_listings WHERE last_review < DATE '2025-05-01' - 365
UNION ALL SELECT 'new_listings_trend', count(DISTINCT date_trunc('month', first_review)) FROM current_listings
UNION ALL SELECT 'general_metrics', 1
UNION ALL SELECT 'top_neighborhoods_by_price', least(20, count(DISTINCT [neighbourhood_cleansed]))
    FROM current_listings WHERE price IS NOT NULL
UNION ALL SELECT 'veteran_hosts_analysis', count(DISTINCT (host_id, host_name))
    FROM current_listings WHERE host_since IS NOT NULL
UNION ALL SELECT 'price_seasonality_analysis', count(DISTINCT (city, month(calendar_date)))
    FROM current_calendar WHERE available AND price IS NOT NULL
