-- Departures 40 or more minutes late per route.
SELECT origin, dest, 1.0::DOUBLE AS delayed, CAST(count(*) AS BIGINT) AS count
FROM train_flights WHERE depdelay >= 40 GROUP BY origin, dest ORDER BY origin NULLS FIRST, dest NULLS FIRST
