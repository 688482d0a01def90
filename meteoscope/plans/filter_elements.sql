-- Raw lines of TMAX, TMIN and PRCP, matched exactly.
SELECT * FROM observations WHERE observation IN ('TMAX', 'TMIN', 'PRCP')
