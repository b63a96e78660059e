-- Stored flights predicted late from origins starting with A on Saturdays.
SELECT _id, pred_dtree, dofW, crsdephour FROM scored_flights
WHERE pred_dtree = 1.0 AND starts_with(origin, 'A') AND dofW = 6
