-- The clean city dimension: distinct lines, missing stations as NULL,
-- country without outer white space alongside the original.
WITH d AS (SELECT DISTINCT city, country, num_visitors, station, station_2 FROM city_stations)
SELECT city, country, regexp_replace(country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS country_clean,
       num_visitors,
       CASE WHEN station IS NULL OR station = '' OR station = 'NULL' THEN NULL ELSE station END AS station,
       station_2,
       NOT (station IS NULL OR station = '' OR station = 'NULL') AS has_station
FROM d
