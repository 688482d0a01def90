-- Every invalid raw line with the first validation rule it breaks.
WITH r AS (
    SELECT *,
           CASE WHEN station IS NULL OR NOT regexp_full_match(station, '[A-Z0-9]{11}') THEN 'station'
                WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{8}')
                     OR try_strptime(date, '%Y%m%d') IS NULL THEN 'date'
                WHEN observation IS NULL OR NOT regexp_full_match(observation, '[A-Z0-9]{4}') THEN 'element'
                WHEN value IS NULL OR value = -9999 THEN 'value' END AS reason
    FROM observations
)
SELECT station, date, observation, value, mflag, qflag, sflag, obstime, received_at, reason
FROM r WHERE reason IS NOT NULL
