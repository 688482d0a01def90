-- Per distinct city line: rows in 2016 and 2017, summary membership,
-- completeness of the six yearly means and the first reason it drops out.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), sy AS (
    SELECT d.station, year(d.date) AS year,
           avg(coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax)) AS tmax,
           avg(coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin)) AS tmin,
           avg(coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp)) AS prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
    WHERE year(d.date) IN (2016, 2017) GROUP BY d.station, year(d.date)
), lines AS (
    SELECT station, city, country, num_visitors,
           count(*) FILTER (WHERE year(date) = 2016) AS rows_2016,
           count(*) FILTER (WHERE year(date) = 2017) AS rows_2017
    FROM daily_readings GROUP BY station, city, country, num_visitors
), flags AS (
    SELECT l.*,
           (station IS NULL OR city IS NULL OR country IS NULL OR num_visitors IS NULL) AS null_key,
           (SELECT a.tmax IS NOT NULL AND a.tmin IS NOT NULL AND a.prcp IS NOT NULL FROM sy a
             WHERE a.station = l.station AND a.year = 2016) AS ok16,
           (SELECT b.tmax IS NOT NULL AND b.tmin IS NOT NULL AND b.prcp IS NOT NULL FROM sy b
             WHERE b.station = l.station AND b.year = 2017) AS ok17
    FROM lines l
)
SELECT station, city, country, num_visitors, rows_2016, rows_2017,
       NOT null_key AND rows_2016 > 0 AND rows_2017 > 0 AS in_summary,
       NOT null_key AND rows_2016 > 0 AND rows_2017 > 0 AND coalesce(ok16, false) AND coalesce(ok17, false) AS complete,
       CASE WHEN null_key THEN 'null_key' WHEN rows_2016 = 0 THEN 'no_2016' WHEN rows_2017 = 0 THEN 'no_2017'
            WHEN NOT (coalesce(ok16, false) AND coalesce(ok17, false)) THEN 'incomplete' ELSE 'ok' END AS reason
FROM flags
