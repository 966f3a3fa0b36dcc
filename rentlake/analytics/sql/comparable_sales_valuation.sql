-- uses: area_sales
SELECT own.borough_name, own.address, own.sale_date, own.sale_price, count(other.sale_price) AS comparable_count,
    own.gross_square_feet * sum(other.sale_price) / sum(other.gross_square_feet) AS estimated_price,
    (own.sale_price - estimated_price) / estimated_price * 100 AS price_difference_percentage
FROM (SELECT *, row_number() OVER () AS sale FROM area_sales) AS own
LEFT JOIN area_sales AS other
    ON own.neighborhood = other.neighborhood AND own.borough_name = other.borough_name
    AND own.building_class_category = other.building_class_category
    AND other.sale_date BETWEEN own.sale_date - 365 AND own.sale_date - 1
GROUP BY own.sale, own.borough_name, own.address, own.sale_date, own.sale_price, own.gross_square_feet
