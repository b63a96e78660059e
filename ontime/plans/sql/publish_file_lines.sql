-- Every line of the delivered files, unchanged.
SELECT line AS value FROM ontime_csv
