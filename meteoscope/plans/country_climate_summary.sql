-- The city summary rolled up to countries, outer white space (U+00A0
-- included) removed from the country text.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), filled AS (
    SELECT d.station, d.city, d.country, d.num_visitors, year(d.date) AS year,
           coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax) AS tmax,
           coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin) AS tmin,
           coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp) AS prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
), sy AS (
    SELECT station, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp
    FROM filled WHERE year IN (2016, 2017) GROUP BY station, year
), lines AS (
    SELECT station, city, country, num_visitors FROM filled
    WHERE year IN (2016, 2017) AND city IS NOT NULL AND country IS NOT NULL
      AND num_visitors IS NOT NULL AND station IS NOT NULL
    GROUP BY station, city, country, num_visitors HAVING count(DISTINCT year) = 2
), summary AS (
    SELECT l.*, a.tmax AS t16, a.tmin AS n16, a.prcp AS p16,
           b.tmax AS t17, b.tmin AS n17, b.prcp AS p17
    FROM lines l
    JOIN sy a ON a.station = l.station AND a.year = 2016
    JOIN sy b ON b.station = l.station AND b.year = 2017
)
SELECT regexp_replace(country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS country,
       count(*) AS n_cities, sum(CAST(num_visitors AS BIGINT)) AS total_visitors,
       avg(t16) AS avg_tmax_2016, avg(n16) AS avg_tmin_2016, avg(p16) AS avg_prcp_2016,
       avg(t17) AS avg_tmax_2017, avg(n17) AS avg_tmin_2017, avg(p17) AS avg_prcp_2017
FROM summary
GROUP BY 1
