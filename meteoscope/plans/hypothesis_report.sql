-- Per series: regression, normality (ln x for precipitation) and the pooled
-- two-sample t-test of x against y.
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
), pts AS (
    SELECT *, CASE WHEN element = 'PRCP' THEN (CASE WHEN x > 0 THEN ln(x) END) ELSE x END AS v FROM points
), reg AS (
    SELECT element, year, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
           avg(x) AS mx, avg(y) AS my
    FROM pts GROUP BY element, year
), reg2 AS (
    SELECT *, n >= 3 AND sxx > 0 AS ok,
           greatest(-1.0, least(1.0, CASE WHEN syy > 0 AND sxx > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END)) AS r,
           n - 2.0 AS df
    FROM reg
), tt AS (
    SELECT element, year, count(*) AS n, avg(x) AS mx, var_samp(x) AS vx, avg(y) AS my, var_samp(y) AS vy
    FROM pts GROUP BY element, year
), tt2 AS (
    SELECT element, year, 2 * n - 2.0 AS df,
           CASE WHEN ((n - 1) * vx + (n - 1) * vy) > 0
                THEN (mx - my) / sqrt(((n - 1) * vx + (n - 1) * vy) / (2 * n - 2.0) * (2.0 / n)) END AS t
    FROM tt
), mom AS (
    SELECT s.element, s.year, count(*) AS n, bool_and(s.v IS NOT NULL) AS ok,
           avg(power(s.v - m.mu, 2)) AS m2, avg(power(s.v - m.mu, 3)) AS m3,
           avg(power(s.v - m.mu, 4)) AS m4
    FROM pts s JOIN (SELECT element, year, avg(v) AS mu FROM pts GROUP BY element, year) m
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
), beta_in AS (
    SELECT element, year, 'reg' AS kind, 1 - r * r AS z, df / 2 AS a, 0.5 AS b FROM reg2 WHERE ok AND df > 0
    UNION ALL
    SELECT element, year, 'tt', df / (df + t * t), df / 2, 0.5 FROM tt2 WHERE t IS NOT NULL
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
       CASE WHEN r.ok THEN sqrt((1 - r.r * r.r) * r.syy / (r.sxx * r.df)) END AS std_err,
       nm.normal_p, t.t AS t_stat, bt.p AS t_p
FROM reg2 r
JOIN normal nm ON nm.element = r.element AND nm.year = r.year
JOIN tt2 t ON t.element = r.element AND t.year = r.year
LEFT JOIN beta bp ON bp.element = r.element AND bp.year = r.year AND bp.kind = 'reg'
LEFT JOIN beta bt ON bt.element = r.element AND bt.year = r.year AND bt.kind = 'tt'
