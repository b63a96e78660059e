-- Count of each delay class per origin; the null class counts 0.
SELECT origin, CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay >= 0 THEN 0.0 END::DOUBLE AS delayed,
       CAST(count(CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay >= 0 THEN 0.0 END) AS BIGINT) AS count
FROM train_flights GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
