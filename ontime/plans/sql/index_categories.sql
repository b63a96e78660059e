-- Category indexes of the training file: most frequent first, ties by text.
WITH v AS (
  SELECT 'carrier' AS feature, carrier AS category FROM train_flights
  UNION ALL SELECT 'dest', dest FROM train_flights
  UNION ALL SELECT 'origin', origin FROM train_flights
  UNION ALL SELECT 'dofW', CAST(dofW AS VARCHAR) FROM train_flights
), c AS (
  SELECT feature, category, count(*) AS n FROM v WHERE category IS NOT NULL GROUP BY feature, category
)
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1 AS INTEGER) AS idx,
       CAST(n AS BIGINT) AS count
FROM c
