-- Stored flights per hour and predicted class.
SELECT crsdephour, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp FROM scored_flights
GROUP BY crsdephour, pred_dtree ORDER BY crsdephour NULLS FIRST, pred_dtree NULLS FIRST
