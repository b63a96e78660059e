-- Stored flights predicted late whose key matches SFO, any character, DEN.
SELECT _id, pred_dtree, dofW, crsdephour FROM scored_flights WHERE pred_dtree = 1.0 AND _id LIKE '%SFO_DEN%'
