"""CSV folders: awkward text survives, null markers come back null."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import types as T

from leadledger import runs
from leadledger.sources.csv import read_csv_table, read_csv_text, write_csv_folder


def test_round_trip_keeps_awkward_text(spark, scratch_dir):
    schema = T.StructType([
        T.StructField("row_seq", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("at", T.TimestampNTZType()),
    ])
    rows = [
        (1, 'comma, "quoted" and\ttab', Decimal("1.50"), dt.datetime(2023, 7, 1, 10, 15)),
        (2, "two\nlines\r\nand more", None, None),
        (3, "  padded  ", Decimal("0.00"), dt.datetime(2024, 2, 29)),
        (4, "", Decimal("-3.25"), None),
        (5, "None", None, None),
        (6, None, None, None),
        (7, "none", None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out")
    write_csv_folder(df, path)
    write_csv_folder(df, path)  # writing again replaces the folder
    back = {r.row_seq: r for r in read_csv_table(spark, path, schema).collect()}
    assert len(back) == 7
    assert back[1].note == 'comma, "quoted" and\ttab' and back[1].amount == Decimal("1.50")
    assert back[1].at == dt.datetime(2023, 7, 1, 10, 15)
    assert back[2].note == "two\nlines\r\nand more"
    assert back[3].note == "  padded  " and back[3].at == dt.datetime(2024, 2, 29)
    assert back[4].note is None and back[4].amount == Decimal("-3.25")
    assert back[5].note is None and back[6].note is None
    assert back[7].note == "none"


def test_text_reading_applies_exact_null_markers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw")
    df = spark.createDataFrame([(t,) for t in ["#N/A", "NA", " None", "NULL", "null", "Null", "-", "n/a"]],
                               "v string")
    write_csv_folder(df, path)
    got = sorted((r.v for r in read_csv_text(spark, path, ["v"]).collect()), key=lambda v: (v is None, v or ""))
    assert got == [" None", "-", "Null", None, None, None, None, None]


def test_exports_of_two_inputs_can_be_read_side_by_side(spark, small_tables, odd_tables):
    for query in (runs.csv_export_round_trip, runs.csv_null_token_reload):
        first, second = query(spark, small_tables), query(spark, odd_tables)
        rows = first.count()
        assert rows != second.count() and first.distinct().count() <= rows
