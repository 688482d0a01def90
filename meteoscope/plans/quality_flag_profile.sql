-- Lines per element and quality flag, and their share of the element's lines.
WITH c AS (SELECT observation, qflag, count(*) AS n_lines FROM observations GROUP BY ALL)
SELECT observation, qflag, n_lines,
       n_lines / sum(n_lines) OVER (PARTITION BY observation) AS share
FROM c
