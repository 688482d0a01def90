-- Days reported and possible at every level of place, element and year.
WITH lines AS (
    SELECT station, observation AS element, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND value IS NOT NULL
      AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), counted AS (
    SELECT station, CAST(year(day) AS INTEGER) AS year, element, count(DISTINCT day) AS days_reported
    FROM lines GROUP BY station, year(day), element
), parts AS (
    SELECT substr(station, 1, 2) AS country, station, element, year, station AS member, days_reported,
           CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days
    FROM counted
)
SELECT country, station, element, year, count(DISTINCT member) AS n_stations,
       CAST(sum(days_reported) AS BIGINT) AS days_reported, CAST(sum(days) AS BIGINT) AS days_possible,
       sum(days_reported) / sum(days) AS coverage
FROM parts
GROUP BY ROLLUP (country, station), CUBE (element, year)
HAVING count(*) > 0
