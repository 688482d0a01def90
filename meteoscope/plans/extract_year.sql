-- Daily rows with their calendar year.
SELECT *, CAST(year(date) AS INTEGER) AS year FROM daily_readings
