WITH spellings AS (
    SELECT column_name, label, lower(trim(label, ' ')) AS folded, count(*) AS row_count
    FROM (SELECT unnest(['room_type', 'property_type', 'neighbourhood_cleansed']) AS column_name,
              unnest([room_type, property_type, neighbourhood_cleansed]) AS label FROM listings)
    WHERE label IS NOT NULL GROUP BY column_name, label),
usual AS (
    SELECT column_name, folded, label AS usual_label, row_count AS usual_rows FROM spellings
    QUALIFY row_number() OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, label) = 1)
SELECT column_name, label, row_count, usual_label, usual_rows
FROM spellings JOIN usual USING (column_name, folded) WHERE label <> usual_label
