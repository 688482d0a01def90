-- The daily extract over every valid yyyyMMdd day of any year, with its year.
WITH days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
           min(CASE WHEN observation = 'PRCP' THEN value END) AS prcp,
           min(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
           min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin
    FROM observations
    WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
)
SELECT d.station, d.prcp, d.tmax, d.tmin, d.day AS date,
       c.city, c.country, c.num_visitors, CAST(year(d.day) AS INTEGER) AS year
FROM days d
JOIN city_stations c ON c.station = d.station
WHERE c.station IS NOT NULL AND c.station <> 'NULL'
