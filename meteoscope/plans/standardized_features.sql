-- Filled features centred and scaled by training-row mean and population
-- deviation, for training, held-out and 2017 rows.
WITH means AS (
    SELECT station, avg(tmax) AS m_tmax, avg(tmin) AS m_tmin, avg(prcp) AS m_prcp
    FROM daily_readings GROUP BY station
), filled AS (
    SELECT d.station, d.city, d.country, d.num_visitors, d.date,
           coalesce(CAST(d.tmax AS DOUBLE), m.m_tmax) AS tmax_filled,
           coalesce(CAST(d.tmin AS DOUBLE), m.m_tmin) AS tmin_filled,
           coalesce(CAST(d.prcp AS DOUBLE), m.m_prcp) AS prcp_filled
    FROM daily_readings d LEFT JOIN means m ON d.station = m.station
), complete AS (
    SELECT *, substr(md5('42|' || station || '|' || city || '|' || strftime(date, '%Y-%m-%d')), 1, 8) < '33333333' AS is_test
    FROM filled
    WHERE station IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND num_visitors IS NOT NULL
      AND date IS NOT NULL AND tmax_filled IS NOT NULL AND tmin_filled IS NOT NULL AND prcp_filled IS NOT NULL
), split AS (
    SELECT *, CASE WHEN year(date) = 2017 THEN 'score' WHEN is_test THEN 'test' ELSE 'train' END AS split
    FROM complete WHERE year(date) IN (2016, 2017)
), st AS (
    SELECT avg(tmax_filled) AS m1, CASE WHEN stddev_pop(tmax_filled) = 0 THEN 1 ELSE stddev_pop(tmax_filled) END AS s1,
           avg(tmin_filled) AS m2, CASE WHEN stddev_pop(tmin_filled) = 0 THEN 1 ELSE stddev_pop(tmin_filled) END AS s2,
           avg(prcp_filled) AS m3, CASE WHEN stddev_pop(prcp_filled) = 0 THEN 1 ELSE stddev_pop(prcp_filled) END AS s3
    FROM split WHERE split = 'train'
)
SELECT station, city, date, split, (tmax_filled - m1) / s1 AS z_tmax, (tmin_filled - m2) / s2 AS z_tmin,
       (prcp_filled - m3) / s3 AS z_prcp
FROM split CROSS JOIN st
