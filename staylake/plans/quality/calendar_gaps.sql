SELECT city, snapshot_date, listing_id, calendar_date + 1 AS gap_start, next_date - 1 AS gap_end,
    (next_date - calendar_date - 1)::INTEGER AS missing_days
FROM (
    SELECT *, lead(calendar_date) OVER (PARTITION BY city, snapshot_date, listing_id ORDER BY calendar_date)
        AS next_date
    FROM calendar WHERE calendar_date IS NOT NULL)
WHERE next_date - calendar_date > 1
