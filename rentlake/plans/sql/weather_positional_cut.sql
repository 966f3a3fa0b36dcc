-- uses: plausible_weather
SELECT * EXCLUDE (raw)
FROM plausible_weather
SEMI JOIN (
    SELECT sheet AS kept
    FROM (SELECT DISTINCT * FROM weather_sheet) AS sheet
    ORDER BY location NULLS FIRST, city1 NULLS FIRST, city2 NULLS FIRST, city3 NULLS FIRST
    OFFSET 9
) ON raw IS NOT DISTINCT FROM kept
