SELECT date_trunc('month', first_review)::DATE AS first_review_month, count(*) AS count
FROM current_listings
WHERE first_review IS NOT NULL
GROUP BY 1
