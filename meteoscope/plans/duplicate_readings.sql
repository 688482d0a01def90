-- Quality-passed station-day-element keys carried by more than one line.
SELECT station, date, observation, count(*) AS n_lines, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM observations
WHERE qflag IS NULL AND station IS NOT NULL AND date IS NOT NULL AND observation IS NOT NULL
GROUP BY station, date, observation
HAVING count(*) > 1
