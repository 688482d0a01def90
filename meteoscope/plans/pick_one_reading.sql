-- The smallest non-NULL value per quality-passed station, date text and element.
SELECT station, date, observation, min(value) AS value FROM observations
WHERE qflag IS NULL GROUP BY station, date, observation
