-- Per station: rows and the mean of each measure's non-NULL values.
SELECT station, count(*) AS n_rows,
       avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin, avg(prcp) AS avg_prcp
FROM daily_readings
GROUP BY station
