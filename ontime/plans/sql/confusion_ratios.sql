-- Confusion shares of all stored flights, on time (0.0) as the positive class.
WITH c AS (
  SELECT count(*) AS total,
         count_if(pred_dtree = 0 AND label = 0) AS tp, count_if(pred_dtree = 1 AND label = 1) AS tn,
         count_if(pred_dtree = 0 AND label = 1) AS fp, count_if(pred_dtree = 1 AND label = 0) AS fn
  FROM scored_flights
)
SELECT CASE WHEN total > 0 THEN tp / total END::DOUBLE AS truep,
       CASE WHEN total > 0 THEN tn / total END::DOUBLE AS truen,
       CASE WHEN total > 0 THEN fp / total END::DOUBLE AS falsep,
       CASE WHEN total > 0 THEN fn / total END::DOUBLE AS falsen
FROM c
