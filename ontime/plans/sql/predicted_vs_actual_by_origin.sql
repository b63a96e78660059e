-- Stored flights per origin, predicted and actual class.
SELECT origin, pred_dtree, CAST(count(pred_dtree) AS BIGINT) AS countp,
       label, CAST(count(label) AS BIGINT) AS countl
FROM scored_flights GROUP BY origin, pred_dtree, label
ORDER BY origin NULLS FIRST, label NULLS FIRST, pred_dtree NULLS FIRST
