-- Complete, in-scope rows of the raw export, renamed to the CLEAN columns.
SELECT DAY_OF_MONTH AS dofM, DAY_OF_WEEK AS dofW, strftime(FL_DATE, '%Y-%m-%d') AS fldate,
       CARRIER AS carrier, FL_NUM AS flnum, ORIGIN AS origin, DEST AS dest,
       CAST((CRS_DEP_TIME + 50) // 100 AS INTEGER) AS crsdephour, CRS_DEP_TIME AS crsdeptime,
       DEP_DELAY_NEW AS depdelay, CRS_ARR_TIME AS crsarrtime, ARR_DELAY_NEW AS arrdelay,
       CRS_ELAPSED_TIME AS crselapsedtime, DISTANCE AS dist
FROM ontime_raw
WHERE DAY_OF_MONTH IS NOT NULL AND DAY_OF_WEEK IS NOT NULL AND FL_DATE IS NOT NULL
  AND CARRIER IS NOT NULL AND FL_NUM IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
  AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL
  AND DEP_DELAY_NEW IS NOT NULL AND NOT isnan(DEP_DELAY_NEW)
  AND ARR_DELAY_NEW IS NOT NULL AND NOT isnan(ARR_DELAY_NEW)
  AND CRS_ELAPSED_TIME IS NOT NULL AND NOT isnan(CRS_ELAPSED_TIME)
  AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)
  AND ORIGIN IN ('ORD', 'JKF', 'LGA', 'EWR', 'BOS', 'IAH', 'ATL', 'DEN', 'SFO', 'MIA')
  AND DEST IN ('ORD', 'JKF', 'LGA', 'EWR', 'BOS', 'IAH', 'ATL', 'DEN', 'SFO', 'MIA')
  AND CARRIER IN ('AA', 'UA', 'DL', 'WN')
