WITH newest AS (SELECT city, max(snapshot_date) AS reviews_snapshot FROM reviews GROUP BY city),
homes AS (
    SELECT l.city, l.id, reviews_snapshot, min(l.price) FILTER (l.price > 0) AS price,
        CASE WHEN reviews_snapshot IS NOT NULL THEN count(DISTINCT r.id) END AS recent_reviews,
        CASE WHEN reviews_snapshot IS NOT NULL
             THEN least(count(DISTINCT r.id) * 2 * greatest(min(l.minimum_nights), 3), 365) END AS nights
    FROM current_listings l
    LEFT JOIN newest n ON n.city = l.city
    LEFT JOIN (SELECT * FROM reviews WHERE snapshot_date::DATE - review_date BETWEEN 0 AND 364) r
        ON r.listing_id = l.id AND r.city = l.city AND r.snapshot_date = reviews_snapshot
    GROUP BY l.city, l.id, reviews_snapshot)
SELECT city, id, reviews_snapshot, recent_reviews, nights AS estimated_nights, nights * price AS estimated_revenue,
    nights > 90 AS over_limit
FROM homes
