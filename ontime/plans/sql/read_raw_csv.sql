-- Delivered CSV lines parsed by position into the 13 RAW columns; header and blank lines skipped.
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
