-- Every daily row with its station means and the gap-filled measures.
WITH means AS (
    SELECT station, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin, avg(prcp) AS avg_prcp
    FROM daily_readings GROUP BY station
)
SELECT d.station, d.prcp, d.tmax, d.tmin, d.date, d.city, d.country, d.num_visitors, d.station_2,
       m.avg_tmax, coalesce(CAST(d.tmax AS DOUBLE), m.avg_tmax) AS tmax_filled,
       m.avg_tmin, coalesce(CAST(d.tmin AS DOUBLE), m.avg_tmin) AS tmin_filled,
       m.avg_prcp, coalesce(CAST(d.prcp AS DOUBLE), m.avg_prcp) AS prcp_filled
FROM daily_readings d LEFT JOIN means m ON d.station = m.station
