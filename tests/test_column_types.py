"""Types found in undeclared CSV columns, against a check in plain Python."""

import csv
import os
import random
import re
import tempfile

import pytest

from staffline.plans.ingest import load_exports
from staffline.sources.csv_io import MISSING, column_types, read_csv_fields, read_table_csv

WHOLE = ["7", "-3", "+12", " 8 ", "007", "9223372036854775807", "-9223372036854775808"]
DECIMAL = ["1.5", "-0.25", "1e3", "2.", ".5", "+1.0E-7", "9223372036854775808", "\t4.0"]
FLAGS = ["True", "TRUE", "true", "False", "FALSE", "false"]
TEXT = ["8h", "\\N", "2021-01-04", "tRue", " true", "1 2", "--1", "1e", "٣", "0x1F", "Infinity", " ", "two\nlines"]


def plain_type(fields):
    def fits(kind, field):
        number = field.strip(" \t\n\r\f\v")
        if kind == "boolean":
            return field in FLAGS
        if kind == "bigint":
            return re.fullmatch("[+-]?[0-9]+", number) and -2**63 <= int(number) < 2**63
        return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number)
    given = [f for f in fields if f not in MISSING]
    if not given:
        return "double"
    return next((k for k in ("boolean", "bigint", "double") if all(fits(k, f) for f in given)), "string")


@pytest.mark.parametrize("seed", range(3))
def test_types_of_mixed_columns(spark, seed):
    made_up = random.Random(seed)
    pools = [WHOLE, DECIMAL, FLAGS, WHOLE + DECIMAL, list(MISSING), WHOLE + FLAGS]
    pools += [WHOLE + [t] for t in TEXT] + [DECIMAL + [made_up.choice(TEXT)], FLAGS + ["1"]]
    columns = [p + made_up.choices(p + list(MISSING), k=30 - len(p)) for p in pools]
    for column in columns:
        made_up.shuffle(column)
    folder = tempfile.mkdtemp(prefix="csv-")
    names = [f"column {k}, called c.{k}" for k in range(len(columns))]
    for part in range(2):
        with open(os.path.join(folder, f"{part}.csv"), "w", newline="", encoding="utf-8") as f:
            rows = csv.writer(f, quoting=csv.QUOTE_ALL)
            rows.writerow(names)
            rows.writerows(list(zip(*columns))[part * 15:][:15])
    got = {r.column_name: (r.data_type, r.null_count) for r in column_types(read_csv_fields(spark, folder)).collect()}
    assert got == {n: (plain_type(c), sum(f in MISSING for f in c)) for n, c in zip(names, columns)}
    typed = read_table_csv(spark, folder)
    assert {f.name: f.dataType.simpleString() for f in typed.schema} == {n: plain_type(c) for n, c in zip(names, columns)}
    first = [r[0] for r in typed.select(f"`{names[0]}`").collect()]
    assert sorted(first, key=repr) == sorted((None if f in MISSING else int(f) for f in columns[0]), key=repr)


def test_exports_are_stored_with_their_types(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/staff.csv", "w", encoding="utf-8") as f:
        f.write("no,paid,rate,joined\n 1 ,true,2,1/2/2020\n2,,0.5,NA\n2,,0.5,NA\n")
    open(f"{folder}/none.csv", "w").write("a,b\n")
    report = load_exports(spark, {"staff": f"{folder}/staff.csv", "none": f"{folder}/none.csv"}, f"{folder}/out", multi_line=False)
    assert sorted(map(tuple, report.collect())) == [
        ("none", "a", "double", 0), ("none", "b", "double", 0), ("staff", "joined", "string", 2),
        ("staff", "no", "bigint", 0), ("staff", "paid", "boolean", 2), ("staff", "rate", "double", 0)]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/out/staff.parquet").collect()), key=repr) == [
        (1, True, 2.0, "1/2/2020"), (2, None, 0.5, None), (2, None, 0.5, None)]
