-- The split of each station's temperature anomalies with the greatest shift.
WITH station_days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, min(value) AS tmax
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation = 'TMAX' AND value BETWEEN -900 AND 600
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
), anomalies AS (
    SELECT station, day, tmax - avg(tmax) OVER (PARTITION BY station, month(day)) AS a FROM station_days
), series AS (
    SELECT station, count(*) AS n, var_pop(a) AS v FROM anomalies GROUP BY station HAVING min(a) < max(a)
), splits AS (
    SELECT s.station, s.day, n, v,
           count(*) FILTER (WHERE o.day < s.day) AS n_before, count(*) FILTER (WHERE o.day >= s.day) AS n_after,
           avg(o.a) FILTER (WHERE o.day >= s.day) - avg(o.a) FILTER (WHERE o.day < s.day) AS shift
    FROM anomalies s JOIN anomalies o USING (station) JOIN series USING (station)
    GROUP BY s.station, s.day, n, v
), scored AS (
    SELECT *, n_before * n_after * shift * shift / (n * v) AS score
    FROM splits WHERE n_before >= 30 AND n_after >= 30
)
SELECT station, day AS break_date, n_before, n_after, shift, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(score, 6) DESC, day) = 1
