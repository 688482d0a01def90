-- Spearman's rank correlation of visitors with each series' x, ties sharing
-- average ranks, with the two-sided t-approximation p-value.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), filled AS (
    SELECT d.station, d.city, d.country, d.num_visitors, year(d.date) AS year,
           coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax) AS tmax,
           coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin) AS tmin,
           coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp) AS prcp
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
), station_year AS (
    SELECT station, year, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(prcp) AS prcp
    FROM filled WHERE year IN (2016, 2017) GROUP BY station, year
), lines AS (
    SELECT station, city, country, num_visitors
    FROM filled
    WHERE year IN (2016, 2017) AND station IS NOT NULL AND city IS NOT NULL
      AND country IS NOT NULL AND num_visitors IS NOT NULL
    GROUP BY station, city, country, num_visitors
    HAVING count(DISTINCT year) = 2
), summary AS (
SELECT l.station, l.city, l.country, l.num_visitors,
       a.tmax AS avg_tmax_2016, a.tmin AS avg_tmin_2016, a.prcp AS avg_prcp_2016,
       b.tmax AS avg_tmax_2017, b.tmin AS avg_tmin_2017, b.prcp AS avg_prcp_2017
FROM lines l
JOIN station_year a ON a.station = l.station AND a.year = 2016
JOIN station_year b ON b.station = l.station AND b.year = 2017
), complete AS (
    SELECT * FROM summary
    WHERE station IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND num_visitors IS NOT NULL
      AND avg_tmax_2016 IS NOT NULL AND avg_tmin_2016 IS NOT NULL AND avg_prcp_2016 IS NOT NULL
      AND avg_tmax_2017 IS NOT NULL AND avg_tmin_2017 IS NOT NULL AND avg_prcp_2017 IS NOT NULL
), points AS (
    SELECT e.element, e.year, c.station, c.city, c.country, c.num_visitors,
           CASE e.element || e.year
                WHEN 'TMAX2016' THEN avg_tmax_2016 / 10 WHEN 'TMIN2016' THEN avg_tmin_2016 / 10
                WHEN 'PRCP2016' THEN avg_prcp_2016 / 100 WHEN 'TMAX2017' THEN avg_tmax_2017 / 10
                WHEN 'TMIN2017' THEN avg_tmin_2017 / 10 ELSE avg_prcp_2017 / 100 END AS x,
           CAST(c.num_visitors AS DOUBLE) AS y
    FROM complete c
    CROSS JOIN (VALUES ('TMAX', 2016), ('TMIN', 2016), ('PRCP', 2016),
                       ('TMAX', 2017), ('TMIN', 2017), ('PRCP', 2017)) AS e(element, year)
), ranked AS (
    SELECT element, year,
           rank() OVER (PARTITION BY element, year ORDER BY x)
             + (count(*) OVER (PARTITION BY element, year, x) - 1) / 2.0 AS rx,
           rank() OVER (PARTITION BY element, year ORDER BY y)
             + (count(*) OVER (PARTITION BY element, year, y) - 1) / 2.0 AS ry
    FROM points
), agg AS (
    SELECT element, year, count(*) AS n, regr_sxx(ry, rx) AS sxx, regr_syy(ry, rx) AS syy, regr_sxy(ry, rx) AS sxy
    FROM ranked GROUP BY element, year
), rho AS (
    SELECT element, year, n,
           CASE WHEN n >= 3 AND sxx > 0 AND syy > 0
                THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS spearman_rho
    FROM agg
), beta_in AS (
    SELECT element, year, 'rho' AS kind, 1 - spearman_rho * spearman_rho AS z, (n - 2) / 2.0 AS a, 0.5 AS b
    FROM rho WHERE spearman_rho IS NOT NULL
), beta_sw AS (
    SELECT *, z > (a + 1) / (a + b + 2) AS flip,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN 1 - z ELSE z END AS zz,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN b ELSE a END AS aa,
           CASE WHEN z > (a + 1) / (a + b + 2) THEN a ELSE b END AS bb
    FROM beta_in
), beta AS (
    SELECT element, year, CASE WHEN any_value(flip) THEN 1 - sum(t) ELSE sum(t) END AS p
    FROM (SELECT element, year, flip,
                 CASE WHEN zz > 0 THEN exp((aa + k) * ln(zz) + bb * ln(1 - zz) + lgamma(aa + bb + k)
                                           - lgamma(aa + 1 + k) - lgamma(bb)) ELSE 0 END AS t
          FROM beta_sw CROSS JOIN range(0, 2000) r(k))
    GROUP BY element, year
)
SELECT r.element, CAST(r.year AS INTEGER) AS year, r.n, r.spearman_rho, b.p AS p_value
FROM rho r LEFT JOIN beta b ON b.element = r.element AND b.year = r.year
