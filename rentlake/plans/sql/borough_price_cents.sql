-- Each borough's mean sale price in cents. Whole-number division makes rounding half up exact.
-- uses: silver_property_sales
SELECT borough_name, (200 * sum(sale_price) + count(*)) // (2 * count(*)) AS property_cents
FROM silver_property_sales
GROUP BY ALL
