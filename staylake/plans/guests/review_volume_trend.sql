WITH dated AS (
    SELECT city, date_trunc('month', min(review_date))::DATE AS month
    FROM reviews WHERE review_date IS NOT NULL GROUP BY city, id),
months AS (
    SELECT city, min(month) AS first_month,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS review_month
    FROM dated GROUP BY city)
SELECT city, review_month, count(*) FILTER (month = review_month) AS reviews,
    count(*) FILTER (date_diff('month', month, review_month) BETWEEN 0 AND 11) AS trailing_12m,
    CASE WHEN date_diff('month', first_month, review_month) >= 12
         THEN count(*) FILTER (date_diff('month', month, review_month) = 12) END AS year_ago
FROM months JOIN dated USING (city)
GROUP BY city, review_month, first_month
