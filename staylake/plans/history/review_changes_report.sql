WITH seen AS (
    SELECT city, snapshot_date, id, min(review_date) AS review_date, list_sort(list(DISTINCT [comments])) AS texts,
        min(snapshot_date) OVER (PARTITION BY city, id) AS first_seen
    FROM reviews GROUP BY city, snapshot_date, id),
pairs AS (
    SELECT city, snapshot_date AS later, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT city, snapshot_date FROM reviews) QUALIFY earlier IS NOT NULL)
SELECT city, later AS snapshot_date, earlier AS previous_snapshot, count(b.texts) AS reviews,
    count(*) FILTER (b.first_seen = later) AS appeared,
    count(*) FILTER (b.first_seen = later AND b.review_date < earlier::DATE) AS backdated,
    count(*) FILTER (a.texts IS NULL AND b.first_seen < later) AS returned,
    count(*) FILTER (a.texts <> b.texts) AS edited,
    count(*) FILTER (b.texts IS NULL) AS vanished
FROM (SELECT * FROM pairs JOIN seen USING (city) WHERE snapshot_date = earlier) a
FULL JOIN (SELECT * FROM pairs JOIN seen USING (city) WHERE snapshot_date = later) b USING (city, earlier, later, id)
GROUP BY city, earlier, later
