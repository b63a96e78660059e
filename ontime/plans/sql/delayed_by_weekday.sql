-- Departures 40 or more minutes late per weekday.
SELECT dofW, 1.0::DOUBLE AS delayed, CAST(count(*) AS BIGINT) AS count
FROM train_flights WHERE depdelay >= 40 GROUP BY dofW ORDER BY dofW NULLS FIRST
