-- Six gap-filled yearly means for 2016 and 2017 for every station of the raw
-- readings with daily rows in both years; no city join.
WITH days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
           min(CASE WHEN observation = 'PRCP' THEN value END) AS prcp,
           min(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
           min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
    FROM observations
    WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND date >= '20160101' AND date < '20180101' AND station IS NOT NULL
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
), means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM days GROUP BY station
), sy AS (
    SELECT d.station, year(d.day) AS year,
           avg(coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax)) AS tmax,
           avg(coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin)) AS tmin,
           avg(coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp)) AS prcp
    FROM days d JOIN means m ON d.station = m.station
    GROUP BY d.station, year(d.day)
)
SELECT a.station,
       a.tmax AS avg_tmax_2016, a.tmin AS avg_tmin_2016, a.prcp AS avg_prcp_2016,
       b.tmax AS avg_tmax_2017, b.tmin AS avg_tmin_2017, b.prcp AS avg_prcp_2017
FROM sy a JOIN sy b ON a.station = b.station AND a.year = 2016 AND b.year = 2017
