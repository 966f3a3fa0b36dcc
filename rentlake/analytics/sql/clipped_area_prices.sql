-- A price p stays while (n * p - sum)^2 <= 9 * (n * sum of squares - sum^2), which is exact in integers.
-- uses: area_sales
WITH RECURSIVE remaining AS (
    SELECT neighborhood, borough_name, list(sale_price::HUGEINT) AS prices, 0 AS rounds
    FROM area_sales
    WHERE neighborhood IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT neighborhood, borough_name, kept, rounds + 1
    FROM (
        SELECT *, [p FOR p IN prices IF (n * p - total) * (n * p - total) <= 9 * (n * squares - total * total)] AS kept
        FROM (
            SELECT *, len(prices) AS n, list_sum(prices) AS total, list_sum([p * p FOR p IN prices]) AS squares
            FROM remaining
        )
    )
    WHERE len(kept) < n
)
SELECT neighborhood, borough_name, max(len(prices)) AS sales_count, min(len(prices)) AS kept_count,
    max_by(list_avg(prices), rounds) AS clipped_avg_price, max(rounds) AS rounds
FROM remaining
GROUP BY neighborhood, borough_name
