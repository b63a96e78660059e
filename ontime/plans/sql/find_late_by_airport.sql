-- Stored flights predicted late whose key contains ATL.
SELECT _id, pred_dtree FROM scored_flights WHERE pred_dtree = 1.0 AND contains(_id, 'ATL')
