-- Stations holding at least one percent of all raw lines, with their share.
SELECT station, count(*) / (SELECT count(*) FROM observations) AS share_est
FROM observations WHERE station IS NOT NULL
GROUP BY station
HAVING count(*) / (SELECT count(*) FROM observations) >= 0.01
