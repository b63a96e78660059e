-- Laying the table out by origin keeps every row unchanged.
SELECT * FROM scored_flights
