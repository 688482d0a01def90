-- Label and gap-filled features of every daily row.
WITH m AS (SELECT station, avg(tmax) AS a, avg(tmin) AS b, avg(prcp) AS c FROM daily_readings GROUP BY station)
SELECT d.num_visitors, coalesce(CAST(d.tmax AS DOUBLE), m.a) AS tmax_filled,
       coalesce(CAST(d.tmin AS DOUBLE), m.b) AS tmin_filled, coalesce(CAST(d.prcp AS DOUBLE), m.c) AS prcp_filled
FROM daily_readings d LEFT JOIN m ON m.station = d.station
