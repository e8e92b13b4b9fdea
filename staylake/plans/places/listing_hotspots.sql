WITH RECURSIVE placed AS (
    SELECT city, id, floor(lat * 128) AS north, floor(lon * 128) AS east
    FROM (
        SELECT city, id, min($number(latitude)) AS lat, min($number(longitude)) AS lon
        FROM current_listings GROUP BY city, id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180),
dense AS (
    SELECT city, north, east, min(id) AS least_id, count(*) AS size FROM placed GROUP BY ALL HAVING count(*) >= 3),
reached (city, north, east, origin) AS (
    SELECT city, north, east, least_id FROM dense
    UNION
    SELECT d.city, d.north, d.east, origin
    FROM reached r JOIN dense d ON r.city = d.city AND abs(r.north - d.north) <= 1 AND abs(r.east - d.east) <= 1),
hotspots AS (
    SELECT city, north, east, hotspot_id, count(*) OVER hotspot AS hotspot_cells,
        (sum(size) OVER hotspot)::BIGINT AS hotspot_listings
    FROM (SELECT city, north, east, min(origin) AS hotspot_id FROM reached GROUP BY ALL)
    JOIN dense USING (city, north, east)
    WINDOW hotspot AS (PARTITION BY city, hotspot_id))
SELECT city, id, hotspot_id, hotspot_cells, hotspot_listings FROM placed LEFT JOIN hotspots USING (city, north, east)
