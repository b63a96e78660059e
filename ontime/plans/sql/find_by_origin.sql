-- Stored flights leaving ATL.
SELECT _id, origin, dest, pred_dtree FROM scored_flights WHERE origin = 'ATL'
