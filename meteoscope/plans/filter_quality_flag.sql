-- Raw lines without a quality flag.
SELECT * FROM observations WHERE qflag IS NULL
