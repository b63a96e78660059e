-- Quality metrics over the table the scored topic builds.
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
, c AS (
  SELECT count(*) AS total,
         count_if(label = 0) AS label0, count_if(label = 1) AS label1,
         count_if(pred_dtree = 0) AS pred0, count_if(pred_dtree = 1) AS pred1,
         count_if(pred_dtree = label) AS correct, count_if(pred_dtree <> label) AS wrong,
         count_if(pred_dtree = 0 AND label = 0) AS tp, count_if(pred_dtree = 1 AND label = 1) AS tn,
         count_if(pred_dtree = 0 AND label = 1) AS fp, count_if(pred_dtree = 1 AND label = 0) AS fn
  FROM latest
)
SELECT CAST(total AS BIGINT) AS total, CAST(label0 AS BIGINT) AS label0, CAST(label1 AS BIGINT) AS label1,
       CAST(pred0 AS BIGINT) AS pred0, CAST(pred1 AS BIGINT) AS pred1,
       CAST(correct AS BIGINT) AS correct, CAST(wrong AS BIGINT) AS wrong,
       CASE WHEN total > 0 THEN correct / total END::DOUBLE AS ratio_correct,
       CASE WHEN total > 0 THEN wrong / total END::DOUBLE AS ratio_wrong,
       CASE WHEN total > 0 THEN tp / total END::DOUBLE AS truep,
       CASE WHEN total > 0 THEN tn / total END::DOUBLE AS truen,
       CASE WHEN total > 0 THEN fp / total END::DOUBLE AS falsep,
       CASE WHEN total > 0 THEN fn / total END::DOUBLE AS falsen
FROM c
