-- Runs of at least five consecutive hot, dry or wet days per city.
WITH days AS (
    SELECT city, country, date, max(tmax) AS tmax, max(prcp) AS prcp
    FROM daily_readings WHERE date IS NOT NULL GROUP BY ALL
), kinds AS (
    SELECT city, country, date, 'hot' AS kind FROM days WHERE tmax >= 300
    UNION ALL SELECT city, country, date, 'dry' FROM days WHERE prcp < 10
    UNION ALL SELECT city, country, date, 'wet' FROM days WHERE prcp >= 10
), starts AS (
    SELECT *, CASE WHEN lag(date) OVER w = date - 1 THEN 0 ELSE 1 END AS first
    FROM kinds WINDOW w AS (PARTITION BY city, country, kind ORDER BY date)
), numbered AS (
    SELECT *, sum(first) OVER (PARTITION BY city, country, kind ORDER BY date) AS run FROM starts
)
SELECT city, country, kind, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days
FROM numbered GROUP BY city, country, kind, run HAVING count(*) >= 5
