-- Normality of stations' yearly means per element and year; ln of the mean
-- for precipitation, NULL results when any mean is not positive.
WITH station_days AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day,
           min(CASE WHEN observation = 'TMAX' THEN value END) AS tmax,
           min(CASE WHEN observation = 'TMIN' THEN value END) AS tmin,
           min(CASE WHEN observation = 'PRCP' THEN value END) AS prcp
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
), long AS (
    SELECT station, year(day) AS year, 'TMAX' AS element, tmax AS value FROM station_days
    UNION ALL SELECT station, year(day), 'TMIN', tmin FROM station_days
    UNION ALL SELECT station, year(day), 'PRCP', prcp FROM station_days
), means AS (
    SELECT element, year, station, avg(value) AS mean FROM long WHERE value IS NOT NULL
    GROUP BY element, year, station
), sample AS (
    SELECT element, year, CASE WHEN element = 'PRCP' THEN (CASE WHEN mean > 0 THEN ln(mean) END) ELSE mean END AS v
    FROM means
), mom AS (
    SELECT s.element, s.year, count(*) AS n, bool_and(s.v IS NOT NULL) AS ok,
           avg(power(s.v - m.mu, 2)) AS m2, avg(power(s.v - m.mu, 3)) AS m3,
           avg(power(s.v - m.mu, 4)) AS m4
    FROM sample s JOIN (SELECT element, year, avg(v) AS mu FROM sample GROUP BY element, year) m
      ON m.element = s.element AND m.year = s.year
    GROUP BY s.element, s.year
), shape AS (
    SELECT element, year, n, ok,
           CASE WHEN ok AND m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
           CASE WHEN ok AND m2 > 0 THEN m4 / (m2 * m2) END AS b2
    FROM mom
), k2 AS (
    SELECT element, year, n, g1, b2,
           g1 * sqrt((n + 1.0) * (n + 3) / (6.0 * (n - 2))) AS yy,
           3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9)) AS beta2,
           (b2 - 3.0 * (n - 1) / (n + 1)) / sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) * (n + 1) * (n + 3) * (n + 5))) AS xk,
           6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3))) AS sb1
    FROM shape WHERE n >= 8 AND g1 IS NOT NULL
), k2b AS (
    SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2,
           6.0 + 8.0 / sb1 * (2.0 / sb1 + sqrt(1 + 4.0 / (sb1 * sb1))) AS aa
    FROM k2
), k2c AS (
    SELECT element, year,
           ln(yy * sqrt((w2 - 1) / 2) + sqrt(power(yy * sqrt((w2 - 1) / 2), 2) + 1)) / sqrt(ln(w2) / 2) AS z1,
           (1 - 2 / (9.0 * aa) - cbrt((1 - 2.0 / aa) / (1 + xk * sqrt(2 / (aa - 4.0))))) / sqrt(2 / (9.0 * aa)) AS z2
    FROM k2b
), normal AS (
    SELECT s.element, s.year, s.n, s.g1, s.b2, exp(-(c.z1 * c.z1 + c.z2 * c.z2) / 2) AS normal_p
    FROM shape s LEFT JOIN k2c c ON c.element = s.element AND c.year = s.year
)
SELECT element, CAST(year AS INTEGER) AS year, n, g1, b2, normal_p FROM normal
