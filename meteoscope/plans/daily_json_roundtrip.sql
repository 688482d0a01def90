-- The daily rows unchanged: a JSON Lines round trip must give them back.
SELECT station, prcp, tmax, tmin, date, city, country, num_visitors, station_2 FROM daily_readings
