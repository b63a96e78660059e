-- Rows per delay class: 1.0 at 40 minutes or more, 0.0 below, null without a delay.
SELECT CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay >= 0 THEN 0.0 END::DOUBLE AS delayed,
       CAST(count(*) AS BIGINT) AS count
FROM train_flights GROUP BY 1 ORDER BY 1 NULLS FIRST
