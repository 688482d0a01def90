-- Share of each year's days with a usable reading, per station and element.
WITH lines AS (
    SELECT station, observation AS element, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND value IS NOT NULL
      AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), counted AS (
    SELECT station, CAST(year(day) AS INTEGER) AS year, element, count(DISTINCT day) AS days_reported
    FROM lines GROUP BY station, year(day), element
)
SELECT station, year, element, days_reported,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days_in_year,
       days_reported / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS coverage
FROM counted
