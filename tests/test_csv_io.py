import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffline.sources import csv_io
from staffline.sources.csv_io import read_csv_fields, read_csv_text, read_table_csv, write_csv
from staffline.sources.holidays import holiday_dates, read_holidays_csv


def test_text_round_trips_with_na_for_nulls(spark):
    # Made-up remarks with separators, quotes, blanks and non-ASCII text.
    rows = [(1, 'He said "fine", then left', " padded ", ["B", "A"], 8.5),
            (2, None, "ශ්‍රී ලංකා 東京 😀", None, None),
            (3, "", "a,b", [], 0.05)]
    df = spark.createDataFrame(rows, "employee_no long, remarks string, note string, codes array<string>, hours double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path, decimals=2)
    back = {r.employee_no: r for r in read_csv_text(spark, path, df.columns).collect()}
    assert back["1"].remarks == 'He said "fine", then left' and back["1"].note == " padded "
    assert back["1"].codes == "B;A" and back["1"].hours == "8.50"
    assert back["2"].remarks == "NA" and back["2"].codes == "NA" and back["2"].hours == "NA"
    assert back["2"].note == "ශ්‍රී ලංකා 東京 😀"
    assert back["3"].remarks == "" and back["3"].hours == "0.05"


def test_table_csv_binds_columns_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "salary.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("net_salary,employee_no,pay_mode\n45000,7,Cash\nNA,8,\n12x,9,\"Bank, Transfer\"\n")
    schema = StructType([StructField("employee_no", LongType()), StructField("net_salary", StringType()),
                         StructField("pay_mode", StringType())])
    got = {r.employee_no: r for r in read_table_csv(spark, path, schema).collect()}
    assert got[7].net_salary == "45000" and got[7].pay_mode == "Cash"
    assert got[8].net_salary is None
    assert got[9].pay_mode == "Bank, Transfer"


def test_holiday_file_without_header_keeps_first_date(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "holidays.csv")
    with open(path, "w") as f:
        f.write('"2017-05-07"\n"2017-05-08"\n"2017-05-07"\n')
    days = sorted(str(r.holiday_date) for r in holiday_dates(read_holidays_csv(spark, path)).collect())
    assert days == ["2017-05-07", "2017-05-08"]


def test_digits_line_breaks_and_missing_tokens(spark):
    df = spark.createDataFrame([(1, "two\nlines", 1.2345), (2, "\\N", 1.5e10), (3, "N/A", 1e-5)], "n long, t string, x double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    write_csv(df, path)
    text = {r.n: (r.t, r.x) for r in read_csv_text(spark, path, df.columns).collect()}
    assert text == {"1": ("two\nlines", "1.2345"), "2": ("\\N", "15000000000"), "3": ("N/A", "0.00001")}
    typed = {r.n: (r.t, r.x) for r in read_table_csv(spark, path, df.schema).collect()}
    assert typed == {1: ("two\nlines", 1.2345), 2: ("\\N", 1.5e10), 3: (None, 1e-5)}


def test_profile_reads_files_without_line_breaks_in_parts(spark, monkeypatch):
    from staffline.plans import profile
    asked = []

    def read(spark, path, schema, multi_line=True):
        asked.append(multi_line)
        return spark.createDataFrame([], schema)

    monkeypatch.setattr(profile, "read_table_csv", read)
    monkeypatch.setattr(profile, "employee_profile", lambda **tables: None)
    monkeypatch.setattr(profile, "write_profile", lambda *a, **k: None)
    monkeypatch.setattr(profile, "latest_profile", lambda *a: None)
    profile.profile_from_csv(spark, "exports", "output", multi_line=False)
    assert asked == [False] * 3


# Made-up remarks. The last ones can't be told line by line, so their files are read whole.
@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("remark, split", [
    ("plain", True), ('"a ""quoted"", word"', True), ('""', True), ("", True), ('"two\nlines"', False),
    ('"""\n"', False), ('5" pipe,"two\nlines', False), ('5" pipe', False), ("one\rreturn", False)])
def test_large_files_are_split_unless_fields_hold_line_breaks(spark, monkeypatch, remark, split, end):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "leaves.csv")
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(end.join(["leave_id,remarks,type", *(f"{i},{remark if i == 700 else 'ill'},A" for i in range(2000))]) + end)
    whole = read_csv_fields(spark, path)
    assert whole.rdd.getNumPartitions() == 1
    rows = sorted(map(tuple, whole.collect()), key=repr)
    monkeypatch.setattr(csv_io, "LARGE_FILE", 1000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_csv_fields(spark, path)
        assert (read.rdd.getNumPartitions() > 1) == split
        assert sorted(map(tuple, read.collect()), key=repr) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
