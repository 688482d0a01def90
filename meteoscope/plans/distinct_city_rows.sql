-- Distinct city lines of the daily rows.
SELECT DISTINCT station, city, country, num_visitors FROM daily_readings
