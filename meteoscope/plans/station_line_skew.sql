-- The twenty stations with the most raw lines and their share of all lines.
WITH c AS (
    SELECT station, count(*) AS n_lines FROM observations WHERE station IS NOT NULL GROUP BY station
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, station ASC) AS INTEGER) AS rank,
           station, n_lines, n_lines / (SELECT count(*) FROM observations) AS share
    FROM c
)
SELECT * FROM r WHERE rank <= 20
