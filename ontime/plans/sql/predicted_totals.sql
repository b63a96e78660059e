-- Stored flights per predicted class.
SELECT pred_dtree, CAST(count(*) AS BIGINT) AS count FROM scored_flights
GROUP BY pred_dtree ORDER BY pred_dtree NULLS FIRST
