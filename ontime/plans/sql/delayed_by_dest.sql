-- Departures 40 or more minutes late per dest.
SELECT dest, 1.0::DOUBLE AS delayed, CAST(count(*) AS BIGINT) AS count
FROM train_flights WHERE depdelay >= 40 GROUP BY dest ORDER BY dest NULLS FIRST
