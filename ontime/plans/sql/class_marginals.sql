-- Stored flights in total and per actual and predicted class.
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(label = 0) AS BIGINT) AS label0, CAST(count_if(label = 1) AS BIGINT) AS label1,
       CAST(count_if(pred_dtree = 0) AS BIGINT) AS pred0, CAST(count_if(pred_dtree = 1) AS BIGINT) AS pred1
FROM scored_flights
