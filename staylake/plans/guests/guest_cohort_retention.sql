WITH visits AS (
    SELECT city, reviewer_id, year(review_date) AS review_year,
        min(year(review_date)) OVER (PARTITION BY city, reviewer_id)::INTEGER AS cohort_year
    FROM reviews WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL),
cohorts AS (SELECT city, cohort_year, count(DISTINCT reviewer_id) AS size FROM visits GROUP BY ALL)
SELECT city, cohort_year, (review_year - cohort_year)::INTEGER AS years_later,
    count(DISTINCT reviewer_id) AS guests, count(DISTINCT reviewer_id) / size AS retention
FROM visits JOIN cohorts USING (city, cohort_year)
GROUP BY city, cohort_year, review_year, size
