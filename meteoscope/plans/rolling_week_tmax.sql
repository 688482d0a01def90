-- Seven-calendar-day trailing mean of daily maximum temperature.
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
SELECT station, day AS date, tmax,
       CAST(count(*) OVER w AS INTEGER) AS n_days, avg(tmax) OVER w AS mean_7d
FROM station_days WHERE tmax IS NOT NULL
WINDOW w AS (PARTITION BY station ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
