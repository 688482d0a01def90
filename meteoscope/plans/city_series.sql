-- The complete summary rows as six series, x scaled to degrees C or cm,
-- y the visitor count, log_x for precipitation.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), filled AS (
    SELECT d.station, d.city, d.country, d.num_visitors, year(d.date) AS year,
           coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax) AS tmax,
           coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin) AS tmin,
           coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp) AS prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
), station_year AS (
    SELECT station, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp
    FROM filled WHERE year IN (2016, 2017) GROUP BY station, year
), lines AS (
    SELECT station, city, country, num_visitors
    FROM filled
    WHERE year IN (2016, 2017) AND station IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND num_visitors IS NOT NULL
    GROUP BY station, city, country, num_visitors
    HAVING count(DISTINCT year) = 2
), summary AS (
SELECT l.station, l.city, l.country, l.num_visitors,
       a.tmax AS avg_tmax_2016, a.tmin AS avg_tmin_2016, a.prcp AS avg_prcp_2016,
       b.tmax AS avg_tmax_2017, b.tmin AS avg_tmin_2017, b.prcp AS avg_prcp_2017
FROM lines l
JOIN station_year a ON a.station = l.station AND a.year = 2016
JOIN station_year b ON b.station = l.station AND b.year = 2017
), complete AS (
    SELECT * FROM summary
    WHERE station IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND num_visitors IS NOT NULL
      AND avg_tmax_2016 IS NOT NULL AND avg_tmin_2016 IS NOT NULL AND avg_prcp_2016 IS NOT NULL
      AND avg_tmax_2017 IS NOT NULL AND avg_tmin_2017 IS NOT NULL AND avg_prcp_2017 IS NOT NULL
), points AS (
    SELECT e.element, e.year, c.station, c.city, c.country, c.num_visitors,
           CASE e.element || e.year
                WHEN 'TMAX2016' THEN avg_tmax_2016 / 10 WHEN 'TMIN2016' THEN avg_tmin_2016 / 10
                WHEN 'PRCP2016' THEN avg_prcp_2016 / 100 WHEN 'TMAX2017' THEN avg_tmax_2017 / 10
                WHEN 'TMIN2017' THEN avg_tmin_2017 / 10 ELSE avg_prcp_2017 / 100 END AS x,
           CAST(c.num_visitors AS DOUBLE) AS y
    FROM complete c
    CROSS JOIN (VALUES ('TMAX', 2016), ('TMIN', 2016), ('PRCP', 2016),
                       ('TMAX', 2017), ('TMIN', 2017), ('PRCP', 2017)) AS e(element, year)
)
SELECT element, CAST(year AS INTEGER) AS year, station, city, country, num_visitors, x, y,
       CASE WHEN element = 'PRCP' AND x > 0 THEN ln(x) END AS log_x
FROM points
