-- Usable extract lines from stations that no city line lists.
SELECT station, count(*) AS n_lines, count(DISTINCT date) AS n_days
FROM observations o
WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
  AND date >= '20160101' AND date < '20180101' AND station IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM city_stations c WHERE c.station = o.station)
GROUP BY station
