-- Valid flight messages as typed FLIGHT records with their topic position.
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
        AND coalesce(json_type(j, '$.dist') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
        AND coalesce(TRY_CAST(j->>'$.dofW' AS DOUBLE) = floor(TRY_CAST(j->>'$.dofW' AS DOUBLE)), false)
        AND coalesce(TRY_CAST(j->>'$.crsdephour' AS DOUBLE) = floor(TRY_CAST(j->>'$.crsdephour' AS DOUBLE)), false)) AS is_valid
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM flight_messages)
)
SELECT partition, "offset", ts,
       j->>'$._id' AS _id,
       CAST(TRY_CAST(j->>'$.dofW' AS DOUBLE) AS INTEGER) AS dofW,
       j->>'$.carrier' AS carrier,
       j->>'$.origin' AS origin,
       j->>'$.dest' AS dest,
       CAST(TRY_CAST(j->>'$.crsdephour' AS DOUBLE) AS INTEGER) AS crsdephour,
       TRY_CAST(j->>'$.crsdeptime' AS DOUBLE) AS crsdeptime,
       CASE WHEN coalesce(json_type(j, '$.depdelay') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN TRY_CAST(j->>'$.depdelay' AS DOUBLE) END AS depdelay,
       TRY_CAST(j->>'$.crsarrtime' AS DOUBLE) AS crsarrtime,
       CASE WHEN coalesce(json_type(j, '$.arrdelay') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) THEN TRY_CAST(j->>'$.arrdelay' AS DOUBLE) END AS arrdelay,
       TRY_CAST(j->>'$.crselapsedtime' AS DOUBLE) AS crselapsedtime,
       TRY_CAST(j->>'$.dist' AS DOUBLE) AS dist
FROM checked WHERE is_valid
