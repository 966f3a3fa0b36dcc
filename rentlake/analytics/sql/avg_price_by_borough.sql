-- uses: borough_price_cents
SELECT borough_name, property_cents / 100 AS avg_property_price FROM borough_price_cents
