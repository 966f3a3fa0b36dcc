-- uses: area_sales
WITH priced AS (
    SELECT neighborhood, borough_name, address, sale_date, sale_price, sale_price / gross_square_feet AS price_per_foot
    FROM area_sales
), quartiles AS (
    SELECT neighborhood, borough_name, list_sort(list(price_per_foot))[(count(*) + 3) // 4] AS lower_quartile,
        list_sort(list(price_per_foot))[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM priced
    GROUP BY neighborhood, borough_name
)
SELECT *, CASE WHEN price_per_foot < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low'
               WHEN price_per_foot > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high' END AS side
FROM priced JOIN quartiles USING (neighborhood, borough_name)
WHERE side IS NOT NULL
