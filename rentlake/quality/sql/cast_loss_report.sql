-- uses: typed_listings, typed_sales, typed_weather
WITH cells AS (
    SELECT 'listings' AS table_name, unnest([
        ('price', raw.price, price IS NOT NULL, typeof(price)),
        ('minimum_nights', raw.minimum_nights, minimum_nights IS NOT NULL, typeof(minimum_nights)),
        ('number_of_reviews', raw.number_of_reviews, number_of_reviews IS NOT NULL, typeof(number_of_reviews)),
        ('reviews_per_month', raw.reviews_per_month, reviews_per_month IS NOT NULL, typeof(reviews_per_month)),
        ('availability_365', raw.availability_365, availability_365 IS NOT NULL, typeof(availability_365)),
        ('latitude', raw.latitude, latitude IS NOT NULL, typeof(latitude)),
        ('longitude', raw.longitude, longitude IS NOT NULL, typeof(longitude))]) AS cell
    FROM typed_listings
    UNION ALL
    SELECT 'property_sales', unnest([
        ('borough', raw.borough, borough IS NOT NULL, typeof(borough)),
        ('land_square_feet', raw.land_square_feet, land_square_feet IS NOT NULL, typeof(land_square_feet)),
        ('gross_square_feet', raw.gross_square_feet, gross_square_feet IS NOT NULL, typeof(gross_square_feet)),
        ('year_built', raw.year_built, year_built IS NOT NULL, typeof(year_built)),
        ('sale_price', raw.sale_price, sale_price IS NOT NULL, typeof(sale_price)),
        ('sale_date', raw.sale_date, sale_date IS NOT NULL, typeof(sale_date))])
    FROM typed_sales
    UNION ALL
    SELECT 'weather_sheet', unnest([
        ('location', raw.location, location IS NOT NULL, typeof(location)),
        ('city1', raw.city1, city1 IS NOT NULL, typeof(city1)),
        ('city2', raw.city2, city2 IS NOT NULL, typeof(city2)),
        ('city3', raw.city3, city3 IS NOT NULL, typeof(city3))])
    FROM typed_weather
)
SELECT table_name, column_name, count(*) - count(text) AS null_count, count(text) FILTER (NOT converts) AS lost_count,
    count(*) FILTER (converts) AS converted_count,
    count(*) FILTER (converts AND type = 'INTEGER' AND regexp_matches(text, '\.[0-9]*[1-9]')) AS cut_count
FROM (SELECT table_name, cell[1] AS column_name, cell[2] AS text, cell[3] AS converts, cell[4] AS type FROM cells)
GROUP BY table_name, column_name
