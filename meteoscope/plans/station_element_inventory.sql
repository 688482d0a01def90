-- Span and amount of quality-passed, validly dated data per station and element.
WITH lines AS (
    SELECT station, observation, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day
    FROM observations
    WHERE qflag IS NULL AND station IS NOT NULL AND observation IS NOT NULL
      AND regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
)
SELECT station, observation, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day) AS n_days, count(*) AS n_lines
FROM lines GROUP BY station, observation
