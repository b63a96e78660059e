-- Rows read, rows with no null or NaN, and of those the rows in scope.
WITH flagged AS (
  SELECT (DAY_OF_MONTH IS NOT NULL AND DAY_OF_WEEK IS NOT NULL AND FL_DATE IS NOT NULL
          AND CARRIER IS NOT NULL AND FL_NUM IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
          AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL
          AND DEP_DELAY_NEW IS NOT NULL AND NOT isnan(DEP_DELAY_NEW)
          AND ARR_DELAY_NEW IS NOT NULL AND NOT isnan(ARR_DELAY_NEW)
          AND CRS_ELAPSED_TIME IS NOT NULL AND NOT isnan(CRS_ELAPSED_TIME)
          AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)) AS complete,
         (ORIGIN IN ('ORD', 'JKF', 'LGA', 'EWR', 'BOS', 'IAH', 'ATL', 'DEN', 'SFO', 'MIA')
          AND DEST IN ('ORD', 'JKF', 'LGA', 'EWR', 'BOS', 'IAH', 'ATL', 'DEN', 'SFO', 'MIA')
          AND CARRIER IN ('AA', 'UA', 'DL', 'WN')) AS in_scope
  FROM ontime_raw
)
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count_if(coalesce(complete, false)) AS BIGINT) AS rows_complete,
       CAST(count_if(coalesce(complete AND in_scope, false)) AS BIGINT) AS rows_in_scope
FROM flagged
