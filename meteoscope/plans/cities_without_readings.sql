-- Listed cities whose station contributes no line to the daily extract.
SELECT DISTINCT city, country, station
FROM city_stations c
WHERE station IS NOT NULL AND station <> 'NULL'
  AND NOT EXISTS (
      SELECT 1 FROM observations o
      WHERE o.station = c.station AND o.qflag IS NULL
        AND o.observation IN ('TMAX', 'TMIN', 'PRCP')
        AND o.date >= '20160101' AND o.date < '20180101')
