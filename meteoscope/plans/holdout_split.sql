-- Complete 2016 daily rows, gap-filled, marked held out by the hashed rule.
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
)
SELECT station, city, date, num_visitors, tmax_filled, tmin_filled, prcp_filled, is_test
FROM complete WHERE year(date) = 2016
