SELECT id, listing_id, city, $date(date) AS review_date, reviewer_id, $text(comments) AS comments,
    min(snapshot_date) OVER (PARTITION BY id) AS first_snapshot, snapshot_date AS last_snapshot
FROM raw_reviews r
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY snapshot_date DESC, r.comments DESC NULLS LAST, $date(date) DESC NULLS LAST,
        reviewer_id DESC NULLS LAST, listing_id DESC, city DESC)
