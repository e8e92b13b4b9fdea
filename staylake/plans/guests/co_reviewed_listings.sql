WITH visits AS (
    SELECT reviewer_id, listing_id FROM raw_reviews WHERE reviewer_id IS NOT NULL
    GROUP BY reviewer_id, listing_id QUALIFY count(*) OVER (PARTITION BY reviewer_id) <= 50),
sized AS (SELECT *, count(*) OVER (PARTITION BY listing_id) AS guests FROM visits),
pairs AS (
    SELECT a.listing_id, b.listing_id AS other_listing_id, count(*) AS shared_guests,
        count(*) / (a.guests + b.guests - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
    GROUP BY a.listing_id, b.listing_id, a.guests, b.guests HAVING count(*) >= 2)
SELECT listing_id,
    row_number() OVER (PARTITION BY listing_id ORDER BY jaccard DESC, other_listing_id)::INTEGER AS similarity_rank,
    other_listing_id, shared_guests, jaccard
FROM pairs
QUALIFY similarity_rank <= 5
