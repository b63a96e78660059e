-- Same-airline connections per airport and carrier, and those missed because the first flight arrived late.
WITH flights AS (
  SELECT DISTINCT * FROM ontime_raw
  WHERE DAY_OF_MONTH IS NOT NULL AND DAY_OF_WEEK IS NOT NULL AND FL_DATE IS NOT NULL AND CARRIER IS NOT NULL AND FL_NUM IS NOT NULL
    AND ORIGIN IS NOT NULL AND DEST IS NOT NULL AND CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL
    AND DEP_DELAY_NEW IS NOT NULL AND NOT isnan(DEP_DELAY_NEW) AND ARR_DELAY_NEW IS NOT NULL AND NOT isnan(ARR_DELAY_NEW)
    AND CRS_ELAPSED_TIME IS NOT NULL AND NOT isnan(CRS_ELAPSED_TIME) AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)
),
timed AS (
  SELECT *, date_diff('day', DATE '1970-01-01', FL_DATE) * 1440 + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS leaves,
         date_diff('day', DATE '1970-01-01', FL_DATE) * 1440 + CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100
           + CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN 1440 ELSE 0 END AS lands
  FROM flights
),
pairs AS (
  SELECT a.DEST AS airport, a.CARRIER AS carrier, a.lands + a.ARR_DELAY_NEW > b.leaves + b.DEP_DELAY_NEW AS missed
  FROM timed a JOIN timed b ON a.CARRIER = b.CARRIER AND a.DEST = b.ORIGIN AND b.DEST <> a.ORIGIN
   AND b.leaves - a.lands BETWEEN 30 AND 180
)
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM pairs GROUP BY airport, carrier
