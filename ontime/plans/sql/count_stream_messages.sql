-- All flight messages, the valid ones and the rest.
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
SELECT CAST(count(*) AS BIGINT) AS messages, CAST(count_if(is_valid) AS BIGINT) AS valid,
       CAST(count(*) - count_if(is_valid) AS BIGINT) AS rejected
FROM checked
