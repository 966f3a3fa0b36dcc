-- Each borough's revenue and return at several occupancies, worked out in whole hundredths.
-- uses: silver_listings, borough_price_cents
SELECT borough_name, occupancy_percent, property_cents / 100 AS avg_property_price,
    revenue_cents / 100 AS estimated_annual_revenue,
    ((20000 * revenue_cents + property_cents) // (2 * property_cents)) / 100 AS roi
FROM (
    SELECT neighbourhood_group AS borough_name, occupancy_percent,
        (200 * sum(price) + count(*)) // (2 * count(*)) AS nightly_cents,
        (200 * sum(availability_365) + count(*)) // (2 * count(*)) AS open_hundredths,
        (nightly_cents * open_hundredths * occupancy_percent + 5000) // 10000 AS revenue_cents
    FROM silver_listings, unnest([50, 60, 70, 80, 90]) AS scenarios(occupancy_percent)
    GROUP BY neighbourhood_group, occupancy_percent
) JOIN borough_price_cents USING (borough_name)
