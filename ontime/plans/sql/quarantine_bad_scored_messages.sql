-- Scored messages that are not valid, unchanged.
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
)
SELECT partition, "offset", ts, value FROM checked WHERE NOT is_valid
