-- Raw lines without flags, observation time and arrival time.
SELECT station, date, observation, value FROM observations
