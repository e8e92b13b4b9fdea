SELECT l.city, l.snapshot_date, l.id,
    max(l.number_of_reviews) AS stated_reviews, count(DISTINCT r.id) AS found_reviews
FROM (SELECT * FROM listings SEMI JOIN raw_reviews USING (city, snapshot_date)) l
LEFT JOIN raw_reviews r ON r.listing_id = l.id AND r.city = l.city AND r.snapshot_date = l.snapshot_date
GROUP BY l.city, l.snapshot_date, l.id
HAVING stated_reviews IS DISTINCT FROM found_reviews
