-- Least-squares yearly curve per station and element, as a regression on the
-- cosine and on what is left of the sine beside it.
WITH readings AS (
    SELECT station, observation AS element, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, min(value) AS v
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation IN ('TMAX', 'TMIN') AND value BETWEEN -900 AND 600
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY ALL
), waves AS (
    SELECT *, cos(2 * pi() * dayofyear(day) / 365.25) AS c, sin(2 * pi() * dayofyear(day) / 365.25) AS s FROM readings
), part AS (
    SELECT station, element, regr_slope(s, c) AS k, avg(s) AS ms, avg(c) AS mc
    FROM waves GROUP BY ALL HAVING count(DISTINCT month(day)) >= 6
), apart AS (
    SELECT w.*, k, (s - ms) - k * (c - mc) AS rest FROM waves w JOIN part USING (station, element)
), fit AS (
    SELECT station, element, count(*) AS n_days, avg(v) AS mv, avg(c) AS mc, avg(s) AS ms, min(v) < max(v) AS varies,
           regr_slope(v, rest) AS b, regr_slope(v, c) - any_value(k) * regr_slope(v, rest) AS a,
           corr(v, c) ^ 2 + corr(v, rest) ^ 2 AS r2
    FROM apart GROUP BY ALL
)
SELECT station, element, n_days, mv - a * mc - b * ms AS level, sqrt(a * a + b * b) AS amplitude,
       CASE WHEN varies THEN (atan2(b, a) * 365.25 / (2 * pi()) + 365.25) % 365.25 END AS peak_day,
       CASE WHEN varies THEN r2 END AS r2
FROM fit
