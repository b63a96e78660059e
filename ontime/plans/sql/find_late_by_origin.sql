-- Stored flights predicted late leaving ATL.
SELECT _id, pred_dtree FROM scored_flights WHERE pred_dtree = 1.0 AND origin = 'ATL'
