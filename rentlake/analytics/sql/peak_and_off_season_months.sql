-- uses: gold_seasonal_trends
SELECT *, row_number() OVER (ORDER BY rental_count DESC, season, month)::INTEGER AS demand_position,
    row_number() OVER (ORDER BY rental_count, season, month) <= 3 AS off_season
FROM gold_seasonal_trends
