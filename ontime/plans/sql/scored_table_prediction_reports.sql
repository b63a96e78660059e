-- The eight prediction reports over the stored flights, stacked.
WITH parsed AS (
  SELECT * FROM scored_flights
)
  SELECT 'total' AS report, NULL::VARCHAR AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'hour' AS report, CAST(crsdephour AS VARCHAR) AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'origin' AS report, CAST(origin AS VARCHAR) AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'origin_label' AS report, CAST(origin AS VARCHAR) AS k1, NULL::VARCHAR AS k2, label AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, CAST(count(label) AS BIGINT) AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'dest' AS report, CAST(dest AS VARCHAR) AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'route' AS report, CAST(origin AS VARCHAR) AS k1, CAST(dest AS VARCHAR) AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'weekday' AS report, CAST(dofW AS VARCHAR) AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
UNION ALL
  SELECT 'carrier' AS report, CAST(carrier AS VARCHAR) AS k1, NULL::VARCHAR AS k2, NULL::DOUBLE AS label, pred_dtree,
         CAST(count(pred_dtree) AS BIGINT) AS countp, NULL::BIGINT AS countl
  FROM parsed GROUP BY ALL
