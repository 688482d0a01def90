-- Each distinct raw date text with its parsed day.
SELECT DISTINCT date AS date_text,
       CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS date
FROM observations
