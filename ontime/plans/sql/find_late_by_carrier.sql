-- Stored flights predicted late whose key starts with AA.
SELECT _id, pred_dtree, dofW, crsdephour FROM scored_flights WHERE pred_dtree = 1.0 AND starts_with(_id, 'AA')
