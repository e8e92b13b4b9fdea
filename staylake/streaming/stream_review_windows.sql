SELECT city, window_start, window_start + 28 AS window_end, count(DISTINCT (id, review_date)) AS reviews
FROM (SELECT city, id, review_date, review_date - unnest(range(28))::INTEGER AS window_start FROM reviews)
WHERE isodow(window_start) = 1
GROUP BY city, window_start
