-- The flight key of every raw row; null when any part is null.
SELECT CARRIER || '_' || strftime(FL_DATE, '%Y-%m-%d') || '_' || ORIGIN || '_' || DEST || '_' || FL_NUM AS _id,
       CARRIER, FL_DATE, ORIGIN, DEST, FL_NUM
FROM ontime_raw
