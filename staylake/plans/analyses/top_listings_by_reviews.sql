SELECT id, name, number_of_reviews, price, city
FROM current_listings
ORDER BY number_of_reviews DESC NULLS LAST, id, city, price NULLS LAST, name NULLS LAST
LIMIT 10
