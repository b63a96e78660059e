-- Stored flights per weekday and predicted class.
SELECT dofW, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY dofW, pred_dtree ORDER BY dofW NULLS FIRST, pred_dtree NULLS FIRST
