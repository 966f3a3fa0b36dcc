-- uses: revenue_by_occupancy
SELECT * EXCLUDE (occupancy_percent) FROM revenue_by_occupancy WHERE occupancy_percent = 80
