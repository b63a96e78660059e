-- Departures more than 40 minutes late per origin, most first.
SELECT origin, CAST(count(*) AS BIGINT) AS count FROM train_flights WHERE depdelay > 40
GROUP BY origin ORDER BY count DESC, origin NULLS FIRST
