-- The raw readings' eight columns after a headerless CSV round trip: text is
-- kept exactly, except that an empty field means NULL in this format.
SELECT nullif(station, '') AS station, nullif(date, '') AS date, nullif(observation, '') AS observation,
       value, nullif(mflag, '') AS mflag, nullif(qflag, '') AS qflag, nullif(sflag, '') AS sflag,
       nullif(obstime, '') AS obstime
FROM observations
