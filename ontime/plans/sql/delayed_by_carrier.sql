-- Departures 40 or more minutes late per carrier.
SELECT carrier, 1.0::DOUBLE AS delayed, CAST(count(*) AS BIGINT) AS count
FROM train_flights WHERE depdelay >= 40 GROUP BY carrier ORDER BY carrier NULLS FIRST
