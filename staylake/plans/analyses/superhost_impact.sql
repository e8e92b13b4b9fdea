SELECT host_is_superhost, count(*) AS total_listings,
    $mean2(review_scores_rating) AS avg_rating, $mean2(price) AS avg_price
FROM current_listings
WHERE host_is_superhost IN ('t', 'f')
GROUP BY host_is_superhost
