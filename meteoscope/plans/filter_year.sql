-- Daily rows of 2016.
SELECT * FROM daily_readings WHERE date >= DATE '2016-01-01' AND date < DATE '2017-01-01'
