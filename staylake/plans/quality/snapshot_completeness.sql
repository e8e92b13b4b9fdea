WITH delivered AS (
    SELECT city, snapshot_date, 'listings' AS dataset, count(*) AS n FROM raw_listings GROUP BY ALL
    UNION ALL SELECT city, snapshot_date, 'calendar', count(*) FROM raw_calendar GROUP BY ALL
    UNION ALL SELECT city, snapshot_date, 'reviews', count(*) FROM raw_reviews GROUP BY ALL),
expected AS (
    SELECT DISTINCT city, snapshot_date, unnest(['listings', 'calendar', 'reviews']) AS dataset FROM delivered),
counted AS (
    SELECT e.*, coalesce(n, 0) AS row_count,
        (SELECT arg_max(d.n, d.snapshot_date) FROM delivered d
         WHERE d.city = e.city AND d.dataset = e.dataset AND d.snapshot_date < e.snapshot_date) AS previous_count
    FROM expected e LEFT JOIN delivered USING (city, snapshot_date, dataset))
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing' WHEN 5 * row_count < 4 * previous_count THEN 'shrunk' ELSE 'ok' END
        AS status
FROM counted
