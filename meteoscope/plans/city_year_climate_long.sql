-- The city summary in long form: each city line, each year its station has
-- rows, each element, with the station's yearly mean of filled values.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), station_year AS (
    SELECT d.station, year(d.date) AS year,
           avg(coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax)) AS tmax,
           avg(coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin)) AS tmin,
           avg(coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp)) AS prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
    WHERE d.date IS NOT NULL
    GROUP BY d.station, year(d.date)
), lines AS (
    SELECT DISTINCT station, city, country, num_visitors FROM daily_readings
)
SELECT l.station, l.city, l.country, l.num_visitors, CAST(s.year AS INTEGER) AS year,
       e.element,
       CASE e.element WHEN 'TMAX' THEN s.tmax WHEN 'TMIN' THEN s.tmin ELSE s.prcp END AS mean
FROM lines l
JOIN station_year s ON s.station = l.station
CROSS JOIN (VALUES ('TMAX'), ('TMIN'), ('PRCP')) AS e(element)
