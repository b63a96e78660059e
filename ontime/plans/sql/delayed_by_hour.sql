-- Departures 40 or more minutes late per scheduled departure hour.
SELECT crsdephour, 1.0::DOUBLE AS delayed, CAST(count(*) AS BIGINT) AS count
FROM train_flights WHERE depdelay >= 40 GROUP BY crsdephour ORDER BY crsdephour NULLS FIRST
