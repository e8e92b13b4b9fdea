WITH RECURSIVE kept AS MATERIALIZED (
    SELECT city, listing_id, month(calendar_date)::INTEGER AS month, ln(price) AS y
    FROM current_calendar WHERE available AND calendar_date IS NOT NULL AND price > 0),
effects (step, city, month, nights, effect) AS (
    SELECT 0, city, month, count(*), 0::DOUBLE FROM kept GROUP BY city, month
    UNION ALL
    SELECT step + 1, city, month, count(*), avg(y - listing_effect)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY city, listing_id) AS listing_effect
        FROM kept JOIN effects USING (city, month) WHERE step < 10)
    GROUP BY step, city, month)
SELECT city, month, nights, exp(effect - avg(effect) OVER (PARTITION BY city)) AS price_factor
FROM effects
WHERE step = 10
