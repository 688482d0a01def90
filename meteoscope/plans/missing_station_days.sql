-- Reported and missing days of 2016-2017 per reporting station, and the
-- longest run of unreported days counting from the range's ends.
WITH station_days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
           min(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
           min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin,
           min(CASE WHEN observation = 'PRCP' THEN value END) AS prcp
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
), reported AS (
    SELECT station, day FROM station_days
    WHERE (tmax IS NOT NULL OR tmin IS NOT NULL OR prcp IS NOT NULL)
      AND day BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
), gaps AS (
    SELECT station, day,
           coalesce(lead(day) OVER (PARTITION BY station ORDER BY day), DATE '2018-01-01') - day - 1 AS gap_after
    FROM reported
)
SELECT station, count(*) AS reported_days, 731 - count(*) AS missing_days,
       CAST(greatest(max(gap_after), min(day) - DATE '2016-01-01') AS INTEGER) AS longest_gap
FROM gaps GROUP BY station
