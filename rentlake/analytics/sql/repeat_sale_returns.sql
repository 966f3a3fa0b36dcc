-- uses: silver_property_sales
WITH transfers AS (
    SELECT borough_name, upper(trim(address, ' ')) AS address, sale_date, avg(sale_price) AS sale_price
    FROM silver_property_sales
    WHERE sale_date IS NOT NULL AND trim(address, ' ') <> ''
    GROUP BY 1, 2, 3
)
SELECT own.*, earlier.sale_date AS previous_date, earlier.sale_price AS previous_price,
    (own.sale_date - previous_date)::INTEGER AS holding_days,
    (own.sale_price / previous_price - 1) * 100 AS gain_percent,
    CASE WHEN holding_days >= 365 THEN (pow(own.sale_price / previous_price, 365.25 / holding_days) - 1) * 100 END
        AS annual_return_percent
FROM transfers AS own
ASOF JOIN transfers AS earlier
    ON own.borough_name = earlier.borough_name AND own.address = earlier.address AND own.sale_date > earlier.sale_date
