"""Cleaning, keys, CSV reading and JSON round trips, on small hand-made rows and the tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from ontime.functions.columns import departure_hour, flight_id
from ontime.operators import cleaning
from ontime.plans import catalog, cleaning_job
from ontime.schemas import RAW
from ontime.session import fresh_path
from ontime.sources.files import parse_csv_lines, scan_raw_csv
from ontime.sources.tables import read_table

# Export rows made up for the test, with the hour each should get and whether it is in scope.
KNOWN_ROWS = [
    ("14,2,2017-03-14,DL,2093,BOS,MIA,1145,12.0,1512,3.0,207.0,1258.0", 11, True),
    ("9,4,2017-02-09,UA,415,SEA,DEN,650,0.0,1029,0.0,159.0,1024.0", 7, False),
    ("22,1,2017-05-22,WN,3318,DEN,TPA,2349,5.0,517,1.0,208.0,1506.0", 23, False),
    ("3,5,2017-03-03,B6,88,ORD,LGA,1050,0.0,1411,0.0,141.0,733.0", 11, False),
    ("30,2,2017-05-30,UA,1207,SFO,EWR,2155,75.0,620,58.0,325.0,2565.0", 22, True),
    ("18,6,2017-02-18,AA,530,MIA,IAH,5,0.0,155,0.0,170.0,964.0", 0, True),
]


def _lines(spark, texts, file_name="f.csv"):
    header = ",".join(f.name for f in RAW.fields)
    rows = [(file_name, 1, header)] + [(file_name, i + 2, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_departure_hour_rounds_half_up(spark):
    df = spark.createDataFrame([(x,) for x in (49, 50, 1049, 1050, 2350, 2400)], "t int")
    assert [r[0] for r in df.select(departure_hour("t")).collect()] == [0, 1, 10, 11, 24, 24]


def test_known_rows_clean_and_key(spark):
    raw = parse_csv_lines(_lines(spark, [t for t, _, _ in KNOWN_ROWS])).drop("file_name", "line_no")
    hours = [r.crsdephour for r in cleaning.normalize_columns(raw).collect()]
    assert hours == [h for _, h, _ in KNOWN_ROWS]
    kept = cleaning.clean_flights(raw).collect()
    assert len(kept) == sum(s for _, _, s in KNOWN_ROWS)
    first = cleaning.to_flight_records(cleaning.clean_flights(raw)).collect()[0].asDict()
    assert first == {"_id": "DL_2017-03-14_BOS_MIA_2093", "dofW": 2, "carrier": "DL", "origin": "BOS",
                     "dest": "MIA", "crsdephour": 11, "crsdeptime": 1145.0, "depdelay": 12.0,
                     "crsarrtime": 1512.0, "arrdelay": 3.0, "crselapsedtime": 207.0, "dist": 1258.0}


def test_jfk_is_out_of_scope_unless_listed(spark):
    raw = parse_csv_lines(_lines(spark, ["1,7,2017-01-01,AA,1,JFK,ATL,1700,0.0,1912,0.0,132.0,762.0"]))
    assert cleaning.clean_flights(raw).count() == 0
    assert cleaning.clean_flights(raw, airports=("JFK", "ATL")).count() == 1


def test_null_key_part_gives_null_key(spark):
    df = spark.createDataFrame([("AA", "2017-01-01", "ATL", "LGA", None)], "c string, d string, o string, t string, n string")
    assert df.select(flight_id("c", "d", "o", "t", "n")).collect()[0][0] is None


def test_csv_lines_with_odd_fields(spark):
    # Made-up export lines: a trailing comma, a quoted carrier, a US-style date,
    # N/A for a delay, a cut-off line and a blank line.
    texts = [
        "1,7,2017-01-01,AA,1678,ATL,LGA,1700,0.00,1912,0.00,132.00,762.00,",
        '1,7,2017-01-01,"DL",1,ATL,LGA,1700,0.00,1912,0.00,132.00,762.00',
        "1,7,01/05/2017,AA,2,ATL,LGA,1700,N/A,1912,0.00,132.00,762.00",
        "1,7,2017-01-01,AA,3,ATL",
        "",
    ]
    rows = parse_csv_lines(_lines(spark, texts)).orderBy("line_no").collect()
    assert len(rows) == 4
    assert rows[0].DISTANCE == 762.0 and rows[0].FL_DATE == datetime.date(2017, 1, 1)
    assert rows[1].CARRIER == "DL"
    assert rows[2].FL_DATE is None and rows[2].DEP_DELAY_NEW is None and rows[2].FL_NUM == "2"
    assert rows[3].ORIGIN == "ATL" and rows[3].DEST is None


def test_csv_files_read_like_csv_lines(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "ontime_csv")
    folder = tmp_path / "csv"
    folder.mkdir()
    for name in [r.file_name for r in lines.select("file_name").distinct().collect()]:
        texts = [r.line for r in lines.where(F.col("file_name") == name).orderBy("line_no").collect()]
        (folder / name).write_text("\n".join(texts) + "\n")
    from_files = scan_raw_csv(spark, str(folder))
    from_lines = parse_csv_lines(lines).drop("file_name", "line_no")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)


def test_cleaning_job_reports_counts_and_refuses_an_existing_folder(spark, sf001):
    raw = read_table(spark, sf001, "ontime_raw")
    out = fresh_path(spark, "clean-test")
    report = cleaning_job.clean_to_json(raw, out)
    counts = catalog.cleaning_counts(spark, sf001).collect()[0]
    assert (report.rows_read, report.rows_complete, report.rows_in_scope) == tuple(counts)
    assert cleaning_job.read_clean(spark, out).count() == report.rows_in_scope
    with pytest.raises(Exception):
        cleaning_job.clean_to_json(raw, out)


def test_keyed_json_reads_hhmm_as_double(spark):
    # A cleaned record made up for the test, written with integer clock times.
    out = fresh_path(spark, "key-test")
    clean = spark.createDataFrame(
        [(1, 7, "2017-01-01", "AA", "1678", "ATL", "LGA", 17, 1700, 0.0, 1912, 0.0, 132.0, 762.0)],
        "dofM int, dofW int, fldate string, carrier string, flnum string, origin string, dest string, "
        "crsdephour int, crsdeptime int, depdelay double, crsarrtime int, arrdelay double, "
        "crselapsedtime double, dist double")
    clean.write.json(out + "/clean")
    cleaning_job.key_json(spark, out + "/clean", out + "/flights")
    row = cleaning_job.read_flights(spark, out + "/flights").collect()[0]
    assert row._id == "AA_2017-01-01_ATL_LGA_1678" and row.crsdeptime == 1700.0
