-- The city list's five columns after a headerless CSV round trip: text is
-- kept exactly, except that an empty field means NULL in this format.
SELECT nullif(city, '') AS city, nullif(country, '') AS country, num_visitors,
       nullif(station, '') AS station, nullif(station_2, '') AS station_2
FROM city_stations
