-- The eight prediction reports over every valid scored message, replays included.
WITH checked AS (
  SELECT *, (coalesce(json_valid(value), false)
        AND coalesce(json_type(j) = 'OBJECT', false)
        AND coalesce(json_type(j, '$._id') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.carrier') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.origin') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.dest') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.dofW') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(json_type(j, '$.crsdephour') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(json_type(j, '$.crsdeptime') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(json_type(j, '$.crsarrtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(json_type(j, '$.crselapsedtime') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(json_type(j, '$.pred_dtree') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)) AS is_valid
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM scored_messages)
),
parsed AS (
  SELECT j->>'$._id' AS _id,
       CAST(TRY_CAST(j->>'$.dofW' AS DOUBLE) AS INTEGER) AS dofW,
       j->>'$.carrier' AS carrier,
       j->>'$.origin' AS origin,
       j->>'$.dest' AS dest,
       CAST(TRY_CAST(j->>'$.crsdephour' AS DOUBLE) AS INTEGER) AS crsdephour,
       TRY_CAST(j->>'$.crsdeptime' AS DOUBLE) AS crsdeptime,
       TRY_CAST(j->>'$.crsarrtime' AS DOUBLE) AS crsarrtime,
       TRY_CAST(j->>'$.crselapsedtime' AS DOUBLE) AS crselapsedtime,
       CASE WHEN coalesce(json_type(j, '$.label') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN TRY_CAST(j->>'$.label' AS DOUBLE) END AS label,
       TRY_CAST(j->>'$.pred_dtree' AS DOUBLE) AS pred_dtree
  FROM checked WHERE is_valid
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
