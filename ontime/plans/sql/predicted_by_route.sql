-- Stored flights per route and predicted class.
SELECT origin, dest, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY origin, dest, pred_dtree ORDER BY origin NULLS FIRST, dest NULLS FIRST, pred_dtree NULLS FIRST
