-- uses: revenue_by_occupancy
SELECT *, CASE WHEN roi > 7 THEN 'high' WHEN roi >= 5 THEN 'good'
               WHEN roi >= 3 THEN 'moderate' ELSE 'low' END AS yield_band
FROM revenue_by_occupancy
