-- The compacted table holds the latest valid scored message per key.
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
  SELECT partition, "offset", ts,
       j->>'$._id' AS _id,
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
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY ts DESC, "offset" DESC, partition DESC) AS rn
    FROM parsed) WHERE rn = 1
)
SELECT _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, crsarrtime, crselapsedtime, label, pred_dtree FROM latest
