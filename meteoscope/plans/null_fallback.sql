-- Daily maximum temperature with gaps filled by the station mean.
WITH m AS (SELECT station, avg(tmax) AS avg_tmax FROM daily_readings GROUP BY station)
SELECT d.station, d.date, d.tmax, m.avg_tmax, coalesce(CAST(d.tmax AS DOUBLE), m.avg_tmax) AS tmax_filled
FROM daily_readings d LEFT JOIN m ON m.station = d.station
