-- Stored flights per origin and predicted class.
SELECT origin, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY origin, pred_dtree ORDER BY origin NULLS FIRST, pred_dtree NULLS FIRST
