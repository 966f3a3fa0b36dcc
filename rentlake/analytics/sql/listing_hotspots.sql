-- uses: located_listings
WITH RECURSIVE dense AS (
    SELECT floor(latitude::DOUBLE * 500)::INTEGER AS r, floor(longitude::DOUBLE * 500)::INTEGER AS c,
        count(*) AS held, sum(price) AS price_total
    FROM located_listings
    GROUP BY r, c
    QUALIFY count(*) > avg(count(*)) OVER ()
), touching AS (
    SELECT [a.r, a.c] AS cell, [b.r, b.c] AS beside
    FROM dense AS a JOIN dense AS b ON b.r BETWEEN a.r - 1 AND a.r + 1 AND b.c BETWEEN a.c - 1 AND a.c + 1
), reached AS (
    SELECT [r, c] AS start, [r, c] AS cell FROM dense
    UNION
    SELECT start, beside FROM reached JOIN touching USING (cell) WHERE start < beside
)
SELECT least_cell[1] AS cell_row, least_cell[2] AS cell_column, count(*) AS cell_count,
    sum(held)::BIGINT AS listing_count, sum(price_total) / sum(held) AS avg_rental_price
FROM (SELECT cell, min(start) AS least_cell FROM reached GROUP BY cell) JOIN dense ON cell = [r, c]
GROUP BY least_cell
