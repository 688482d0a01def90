-- Per station and year, the mean of each measure after filling gaps with the
-- station mean over all rows and years.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
)
SELECT d.station, CAST(year(d.date) AS INTEGER) AS year, count(*) AS n_rows,
       avg(coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax)) AS mean_tmax,
       avg(coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin)) AS mean_tmin,
       avg(coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp)) AS mean_prcp
FROM daily_readings d LEFT JOIN means m ON d.station = m.station
WHERE d.date IS NOT NULL
GROUP BY d.station, year(d.date)
