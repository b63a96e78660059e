-- Correct and wrong stored predictions and their shares of all stored flights.
WITH c AS (
  SELECT count(*) AS total, count_if(pred_dtree = label) AS correct, count_if(pred_dtree <> label) AS wrong
  FROM scored_flights
)
SELECT CAST(total AS BIGINT) AS total, CAST(correct AS BIGINT) AS correct, CAST(wrong AS BIGINT) AS wrong,
       CASE WHEN total > 0 THEN correct / total END::DOUBLE AS ratio_correct,
       CASE WHEN total > 0 THEN wrong / total END::DOUBLE AS ratio_wrong
FROM c
