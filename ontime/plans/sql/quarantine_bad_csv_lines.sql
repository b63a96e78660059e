-- Data lines of the delivered CSV files that lack fields or have fields that don't read as their column's type.
WITH body AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN f[2:-2] ELSE f END) AS f
  FROM ontime_csv
  WHERE line_no <> 1 AND NOT regexp_full_match(line, '\s*')
),
fields AS (
  SELECT *, unnest([
    {'i': 1, 'name': 'DAY_OF_MONTH', 'type': 'int'}, {'i': 2, 'name': 'DAY_OF_WEEK', 'type': 'int'}, {'i': 3, 'name': 'FL_DATE', 'type': 'date'},
    {'i': 4, 'name': 'CARRIER', 'type': 'text'}, {'i': 5, 'name': 'FL_NUM', 'type': 'text'}, {'i': 6, 'name': 'ORIGIN', 'type': 'text'},
    {'i': 7, 'name': 'DEST', 'type': 'text'}, {'i': 8, 'name': 'CRS_DEP_TIME', 'type': 'int'}, {'i': 9, 'name': 'DEP_DELAY_NEW', 'type': 'double'},
    {'i': 10, 'name': 'CRS_ARR_TIME', 'type': 'int'}, {'i': 11, 'name': 'ARR_DELAY_NEW', 'type': 'double'},
    {'i': 12, 'name': 'CRS_ELAPSED_TIME', 'type': 'double'}, {'i': 13, 'name': 'DISTANCE', 'type': 'double'}]) AS c
  FROM body
),
bad AS (
  SELECT file_name, line_no, line, c.i AS i, c.name AS name FROM fields
  WHERE len(f) < c.i OR (f[c.i] <> '' AND CASE c.type
    WHEN 'int' THEN NOT regexp_full_match(f[c.i], '-?[0-9]+') OR TRY_CAST(f[c.i] AS INTEGER) IS NULL
    WHEN 'double' THEN NOT regexp_full_match(f[c.i], '-?[0-9]+(\.[0-9]+)?') OR TRY_CAST(f[c.i] AS DOUBLE) IS NULL
    WHEN 'date' THEN NOT regexp_full_match(f[c.i], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f[c.i] AS DATE) IS NULL
    ELSE false END)
)
SELECT file_name, line_no, line, list(name ORDER BY i) AS bad_fields FROM bad GROUP BY file_name, line_no, line
