-- Quality-passed TMAX, TMIN and PRCP lines with the sentinel or an
-- implausible value.
SELECT station, date, observation, value, received_at,
       CASE WHEN value = -9999 THEN 'sentinel' ELSE 'range' END AS rule
FROM observations
WHERE qflag IS NULL AND value IS NOT NULL AND observation IN ('TMAX', 'TMIN', 'PRCP')
  AND (value = -9999
       OR (observation IN ('TMAX', 'TMIN') AND (value < -900 OR value > 600))
       OR (observation = 'PRCP' AND (value < 0 OR value > 20000)))
