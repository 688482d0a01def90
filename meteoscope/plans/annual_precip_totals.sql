-- Yearly precipitation per listed city line.
WITH daily AS (
    SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, min(value) AS prcp
    FROM observations
    WHERE qflag IS NULL AND observation = 'PRCP' AND station IS NOT NULL
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    GROUP BY station, date
), cities AS (
    SELECT DISTINCT station, city, country, num_visitors FROM city_stations
    WHERE station IS NOT NULL AND station <> 'NULL'
)
SELECT c.station, c.city, c.country, c.num_visitors, CAST(year(d.day) AS INTEGER) AS year,
       count(*) AS days_reported, sum(CAST(d.prcp AS BIGINT)) AS total_prcp,
       count(*) FILTER (WHERE d.prcp > 0) AS wet_days, max(d.prcp) AS max_prcp
FROM daily d JOIN cities c ON c.station = d.station
WHERE d.prcp IS NOT NULL
GROUP BY c.station, c.city, c.country, c.num_visitors, year(d.day)
