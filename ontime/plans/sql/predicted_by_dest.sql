-- Stored flights per dest and predicted class.
SELECT dest, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY dest, pred_dtree ORDER BY dest NULLS FIRST, pred_dtree NULLS FIRST
