SELECT id, name, last_review AS last_review_date, number_of_reviews
FROM current_listings
WHERE last_review < DATE '2025-05-01' - 365
ORDER BY last_review, id, number_of_reviews NULLS LAST, name NULLS LAST
LIMIT 100
