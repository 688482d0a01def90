-- Counts of the city-list problems that change downstream results.
WITH listed AS (
    SELECT * FROM city_stations WHERE station IS NOT NULL AND station <> 'NULL'
), shared AS (
    SELECT station FROM listed GROUP BY station HAVING count(DISTINCT row(city, country)) > 1
), repeats AS (
    SELECT coalesce(sum(n - 1), 0) AS n
    FROM (SELECT count(*) AS n FROM city_stations GROUP BY city, country, num_visitors, station, station_2)
)
SELECT 'station_null' AS issue, count(*) FILTER (WHERE station IS NULL OR station = '') AS n_rows FROM city_stations
UNION ALL SELECT 'station_null_text', count(*) FILTER (WHERE station = 'NULL') FROM city_stations
UNION ALL SELECT 'repeated_line', CAST(n AS BIGINT) FROM repeats
UNION ALL SELECT 'shared_station', count(*) FROM listed WHERE station IN (SELECT station FROM shared)
UNION ALL SELECT 'visitors_null', count(*) FILTER (WHERE num_visitors IS NULL) FROM city_stations
UNION ALL SELECT 'no_readings', count(*) FROM listed l
          WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.station = l.station)
