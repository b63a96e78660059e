-- Stored flights per carrier and predicted class.
SELECT carrier, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY carrier, pred_dtree ORDER BY carrier NULLS FIRST, pred_dtree NULLS FIRST
