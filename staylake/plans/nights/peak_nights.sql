WITH days AS (
    SELECT city, calendar_date, count(*) AS nights, count(*) FILTER (NOT available) AS booked
    FROM current_calendar WHERE calendar_date IS NOT NULL AND available IS NOT NULL GROUP BY city, calendar_date),
compared AS (
    SELECT d.city, d.calendar_date, d.nights, d.booked / d.nights AS booked_share,
        sum(o.booked) / sum(o.nights) AS usual_share, 1 / d.nights + 1 / sum(o.nights) AS thinness
    FROM days d LEFT JOIN days o ON o.city = d.city AND abs(o.calendar_date - d.calendar_date) IN (7, 14, 21)
    GROUP BY d.city, d.calendar_date, d.nights, d.booked)
SELECT * EXCLUDE (thinness),
    (booked_share - usual_share) / nullif(sqrt(usual_share * (1 - usual_share) * thinness), 0) AS surprise,
    coalesce(surprise >= 3, false) AS is_peak
FROM compared
