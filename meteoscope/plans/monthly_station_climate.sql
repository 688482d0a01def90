-- Monthly climate per station from the station-day table.
WITH station_days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
           min(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
           min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin,
           min(CASE WHEN observation = 'PRCP' THEN value END) AS prcp
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
)
SELECT station, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*) AS n_days, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin,
       sum(CAST(prcp AS BIGINT)) AS total_prcp, count(prcp) AS prcp_days,
       count(*) FILTER (WHERE prcp > 0) AS wet_days
FROM station_days GROUP BY station, year(day), month(day)
