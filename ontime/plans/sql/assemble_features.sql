-- Delay class and feature vector of each training flight: one-hot blocks, then the numeric columns.
WITH v AS (
  SELECT 'carrier' AS feature, carrier AS category FROM train_flights
  UNION ALL SELECT 'dest', dest FROM train_flights
  UNION ALL SELECT 'origin', origin FROM train_flights
  UNION ALL SELECT 'dofW', CAST(dofW AS VARCHAR) FROM train_flights
), c AS (
  SELECT feature, category, count(*) AS n FROM v WHERE category IS NOT NULL GROUP BY feature, category
), idx AS (
  SELECT feature, category,
         row_number() OVER (PARTITION BY feature ORDER BY n DESC, category) - 1 AS idx,
         count(*) OVER (PARTITION BY feature) AS k
  FROM c
), enc AS (
  SELECT t.*,
         list_transform(range(i_carrier.k - 1), lambda i: CASE WHEN i = i_carrier.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS carrierEnc,
         list_transform(range(i_dest.k - 1), lambda i: CASE WHEN i = i_dest.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS destEnc,
         list_transform(range(i_origin.k - 1), lambda i: CASE WHEN i = i_origin.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS originEnc,
         list_transform(range(i_dofW.k - 1), lambda i: CASE WHEN i = i_dofW.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS dofWEnc
  FROM train_flights t
  JOIN idx i_carrier ON i_carrier.feature = 'carrier' AND i_carrier.category = t.carrier
  JOIN idx i_dest ON i_dest.feature = 'dest' AND i_dest.category = t.dest
  JOIN idx i_origin ON i_origin.feature = 'origin' AND i_origin.category = t.origin
  JOIN idx i_dofW ON i_dofW.feature = 'dofW' AND i_dofW.category = CAST(t.dofW AS VARCHAR)
)
SELECT _id, CASE WHEN depdelay >= 40 THEN 1.0 WHEN depdelay >= 0 THEN 0.0 END::DOUBLE AS label,
       list_concat(carrierEnc, destEnc, originEnc, dofWEnc,
                   [CAST(crsdephour AS DOUBLE), crselapsedtime, crsarrtime, crsdeptime, dist]) AS features
FROM enc
