-- Keys whose value changed between deliveries, first and last values.
WITH l AS (
    SELECT station, date, observation, value, received_at,
           row_number() OVER (PARTITION BY station, date, observation ORDER BY received_at ASC, value ASC) AS first_rank,
           row_number() OVER (PARTITION BY station, date, observation ORDER BY received_at DESC, value ASC) AS last_rank
    FROM observations
    WHERE station IS NOT NULL AND date IS NOT NULL AND observation IS NOT NULL AND value IS NOT NULL
)
SELECT station, date, observation, count(*) AS n_lines, count(DISTINCT value) AS n_values,
       max(CASE WHEN first_rank = 1 THEN value END) AS first_value,
       max(CASE WHEN last_rank = 1 THEN value END) AS last_value,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM l GROUP BY station, date, observation
HAVING count(DISTINCT value) >= 2
