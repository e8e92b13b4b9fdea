WITH homes AS (
    SELECT city, snapshot_date, id, min(host_id) AS host_id, min(minimum_nights) AS minimum_nights,
        min(translate(trim(license, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            FILTER (regexp_matches(license, '[0-9]')) AS permit,
        count(*) FILTER (trim(license, ' ') <> '') > 0 AS declared,
        count(*) FILTER (lower(license) SIMILAR TO '.*(exempt|exent|esent|isent|befreit|not required|not needed).*') > 0
            AS exempted,
        count(*) FILTER (lower(license) SIMILAR TO '.*(pending|applied|in progress|en trámite|en cours|beantragt).*') > 0
            AS waiting
    FROM listings GROUP BY city, snapshot_date, id)
SELECT city, snapshot_date, count(*) AS listings, count(permit) AS licensed,
    count(*) FILTER (permit IS NULL AND exempted) AS exempt,
    count(*) FILTER (permit IS NULL AND NOT exempted AND waiting) AS pending,
    count(*) FILTER (permit IS NULL AND NOT exempted AND NOT waiting AND declared) AS other_text,
    count(*) FILTER (NOT declared) AS unlicensed,
    count(*) FILTER (NOT declared AND minimum_nights < 30) AS unlicensed_short_stays,
    count(permit) FILTER (hosts > 1) AS shared_permits
FROM (SELECT *, count(DISTINCT host_id) OVER (PARTITION BY city, snapshot_date, permit) AS hosts FROM homes)
GROUP BY city, snapshot_date
