-- Each city's three hottest days per year, ties broken by the earlier date.
WITH days AS (
    SELECT city, country, CAST(year(date) AS INTEGER) AS year, date, max(CAST(tmax AS DOUBLE)) AS tmax
    FROM daily_readings WHERE date IS NOT NULL AND tmax IS NOT NULL
    GROUP BY city, country, year(date), date
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY city, country, year ORDER BY tmax DESC, date ASC) AS INTEGER) AS rank
    FROM days
)
SELECT city, country, year, rank, date, tmax FROM ranked WHERE rank <= 3
