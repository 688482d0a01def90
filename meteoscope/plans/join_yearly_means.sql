-- Daily rows of 2016 and 2017 with their station's yearly means of filled values.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), ym AS (
    SELECT d.station, year(d.date) AS year,
           avg(coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax)) AS mean_tmax,
           avg(coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin)) AS mean_tmin,
           avg(coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp)) AS mean_prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
    WHERE d.date IS NOT NULL
    GROUP BY d.station, year(d.date)
)
SELECT d.station, CAST(year(d.date) AS INTEGER) AS year, d.prcp, d.tmax, d.tmin, d.date, d.city, d.country,
       d.num_visitors, d.station_2, y.mean_tmax, y.mean_tmin, y.mean_prcp
FROM daily_readings d JOIN ym y ON y.station = d.station AND y.year = year(d.date)
WHERE year(d.date) IN (2016, 2017)
