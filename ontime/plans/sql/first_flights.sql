-- The five stored flights with the smallest keys.
SELECT * FROM scored_flights ORDER BY _id LIMIT 5
