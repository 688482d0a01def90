-- Regression of listed cities' visitors on their station's yearly mean, per
-- element and year of the raw readings (no filling).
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
), cities AS (
    SELECT DISTINCT station, city, country, num_visitors FROM city_stations
    WHERE station IS NOT NULL AND station <> 'NULL' AND num_visitors IS NOT NULL
), pts AS (
    SELECT m.element, m.year, m.mean AS x, CAST(c.num_visitors AS DOUBLE) AS y
    FROM means m JOIN cities c ON c.station = m.station
), reg AS (
    SELECT element, year, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
           avg(x) AS mx, avg(y) AS my
    FROM pts GROUP BY element, year
), reg2 AS (
    SELECT *, n >= 3 AND sxx > 0 AS ok,
           greatest(-1.0, least(1.0, CASE WHEN syy > 0 AND sxx > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END)) AS r,
           n - 2.0 AS df
    FROM reg
), beta_in AS (
    SELECT element, year, 'reg' AS kind, 1 - r * r AS z, df / 2 AS a, 0.5 AS b FROM reg2 WHERE ok AND df > 0
), beta_sw AS (
    SELECT *, z > (a + 1) / (a + b + 2) AS flip,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN 1 - z ELSE z END AS zz,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN b ELSE a END AS aa,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN a ELSE b END AS bb
    FROM beta_in
), beta AS (
    -- I_z(a, b) as the series sum_k G(a+b+k) / (G(a+1+k) G(b)) z^(a+k) (1-z)^b,
    -- taken on the side of the symmetry I_z(a, b) = 1 - I_(1-z)(b, a) where it converges fast.
    SELECT element, year, kind,
           CASE WHEN any_value(flip) THEN 1 - sum(t) ELSE sum(t) END AS p
    FROM (SELECT element, year, kind, flip,
                 CASE WHEN zz > 0 THEN exp((aa + k) * ln(zz) + bb * ln(1 - zz) + lgamma(aa + bb + k)
                                           - lgamma(aa + 1 + k) - lgamma(bb)) ELSE 0 END AS t
          FROM beta_sw CROSS JOIN range(0, 2000) r(k))
    GROUP BY element, year, kind
)
SELECT r.element, CAST(r.year AS INTEGER) AS year, r.n,
       CASE WHEN r.ok THEN r.sxy / r.sxx END AS slope,
       CASE WHEN r.ok THEN r.my - r.sxy / r.sxx * r.mx END AS intercept,
       CASE WHEN r.ok THEN r.r END AS r_value,
       bp.p AS p_value,
       CASE WHEN r.ok THEN sqrt((1 - r.r * r.r) * r.syy / (r.sxx * r.df)) END AS std_err
FROM reg2 r LEFT JOIN beta bp ON bp.element = r.element AND bp.year = r.year AND bp.kind = 'reg'
