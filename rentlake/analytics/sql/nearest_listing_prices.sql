-- Compares every listing with every other one of its room type, so it suits small inputs only.
-- uses: located_listings
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, id, room_type, price, latitude::DOUBLE * 111200 AS y,
        longitude::DOUBLE * 84300 AS x
    FROM located_listings
), distances AS (
    SELECT own.point, other.id, other.price, sqrt((own.x - other.x) ** 2 + (own.y - other.y) ** 2) AS metres
    FROM points AS own JOIN points AS other ON own.room_type = other.room_type AND own.id <> other.id
), nearest AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY point ORDER BY round(metres * 1000), id, price) <= 5
)
SELECT points.id, room_type, points.price, count(metres)::INTEGER AS competitor_count,
    avg(nearest.price) AS competitor_price, max(metres) AS farthest_metres
FROM points LEFT JOIN nearest USING (point)
GROUP BY point, points.id, room_type, points.price
