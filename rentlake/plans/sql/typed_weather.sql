-- Every raw weather row with its day and temperatures converted; `raw` is the row as it was.
SELECT raw,
    CASE WHEN regexp_full_match(location, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(left(location, 10) AS DATE) END AS location,
    TRY_CAST(regexp_extract(city1, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS city1,
    TRY_CAST(regexp_extract(city2, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS city2,
    TRY_CAST(regexp_extract(city3, '^\s*([+-]?\d+(\.\d+)?)\s*$', 1) AS FLOAT) AS city3
FROM weather_sheet AS raw
