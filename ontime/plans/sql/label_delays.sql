-- The delay class of every training flight.
SELECT _id, depdelay, CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay >= 0 THEN 0.0 END::DOUBLE AS label
FROM train_flights
