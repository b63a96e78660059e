-- Cleaned CSV flights of January to April 2017, keyed and split into training and test months.
WITH clean AS (
WITH ontime_raw AS (
WITH body AS (
  SELECT file_name, line_no,
         list_transform(string_split(line, ','),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN f[2:-2] ELSE f END) AS f
  FROM ontime_csv
  WHERE line_no <> 1 AND NOT regexp_full_match(line, '\s*')
), v AS (
  SELECT file_name, line_no,
         list_transform(f, lambda x: nullif(x, '')) AS f
  FROM body
)
SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
       TRY_CAST(f[1] AS INTEGER) AS DAY_OF_MONTH,
       TRY_CAST(f[2] AS INTEGER) AS DAY_OF_WEEK,
       CASE WHEN regexp_full_match(f[3], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(f[3] AS DATE) END AS FL_DATE,
       f[4] AS CARRIER, f[5] AS FL_NUM, f[6] AS ORIGIN, f[7] AS DEST,
       TRY_CAST(f[8] AS INTEGER) AS CRS_DEP_TIME,
       TRY_CAST(f[9] AS DOUBLE) AS DEP_DELAY_NEW,
       TRY_CAST(f[10] AS INTEGER) AS CRS_ARR_TIME,
       TRY_CAST(f[11] AS DOUBLE) AS ARR_DELAY_NEW,
       TRY_CAST(f[12] AS DOUBLE) AS CRS_ELAPSED_TIME,
       TRY_CAST(f[13] AS DOUBLE) AS DISTANCE
FROM v
)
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
)
SELECT CASE WHEN fldate < '2017-03' THEN 'train' ELSE 'test' END AS split,
       concat(carrier, '_', fldate, '_', origin, '_', dest, '_', flnum) AS _id, dofW, carrier, origin, dest, crsdephour,
       CAST(crsdeptime AS DOUBLE) AS crsdeptime, depdelay, CAST(crsarrtime AS DOUBLE) AS crsarrtime, arrdelay, crselapsedtime, dist
FROM clean WHERE fldate >= '2017-01' AND fldate < '2017-05'
