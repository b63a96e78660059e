-- Distinct origins of the stored flights.
SELECT DISTINCT origin FROM scored_flights ORDER BY origin NULLS FIRST
