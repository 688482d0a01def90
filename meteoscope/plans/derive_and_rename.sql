-- Raw lines with the date text replaced by the parsed day (NULL when invalid).
SELECT station, observation, value, mflag, qflag, sflag, obstime, received_at,
       CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS date
FROM observations
