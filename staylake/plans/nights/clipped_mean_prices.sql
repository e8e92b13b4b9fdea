WITH RECURSIVE kept (step, city, snapshot_date, price) AS (
    SELECT 0, city, snapshot_date, price FROM calendar WHERE price > 0
    UNION ALL
    SELECT step + 1, city, snapshot_date, price FROM kept WHERE step < 10
    WINDOW file AS (PARTITION BY city, snapshot_date)
    QUALIFY abs(price - avg(price) OVER file) <= 3 * stddev_pop(price) OVER file + 0.005),
steps AS (SELECT step, city, snapshot_date, count(*) AS n, avg(price) AS mean_price FROM kept GROUP BY ALL)
SELECT city, snapshot_date, min(n) AS kept_rows, max(n) - min(n) AS dropped_rows,
    (count(DISTINCT n) - 1)::INTEGER AS rounds, arg_max(mean_price, step) AS clipped_mean
FROM steps
GROUP BY city, snapshot_date
