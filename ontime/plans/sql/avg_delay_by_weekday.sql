-- Mean departure delay per weekday, highest first.
SELECT dofW, avg(depdelay) AS avgdelay FROM train_flights
GROUP BY dofW ORDER BY avgdelay DESC NULLS LAST, dofW NULLS FIRST
