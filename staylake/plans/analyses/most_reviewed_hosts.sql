SELECT host_id, host_name, sum(number_of_reviews)::BIGINT AS total_reviews, count(*) AS total_listings
FROM current_listings
GROUP BY host_id, host_name
ORDER BY total_reviews DESC NULLS LAST, host_id NULLS LAST, host_name NULLS LAST
LIMIT 10
