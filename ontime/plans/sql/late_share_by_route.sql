-- Per route: training flights with a known delay, those 40+ minutes late, and their share.
SELECT origin, dest, CAST(count(depdelay) AS BIGINT) AS flights,
       CAST(count_if(depdelay >= 40) AS BIGINT) AS late,
       CASE WHEN count(depdelay) > 0 THEN count_if(depdelay >= 40) / count(depdelay) END::DOUBLE AS late_share
FROM train_flights GROUP BY origin, dest ORDER BY origin NULLS FIRST, dest NULLS FIRST
