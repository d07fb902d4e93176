"""Column functions on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leadledger.functions import (
    pct,
    city_label,
    integer_text,
    is_lost,
    is_paid,
    level_label,
    money_or_zero,
    normalize_flag,
    owner_label,
    parse_day_first,
    parse_money_text,
    round_half_even,
    strip_text,
    whole_number_or_zero,
)
from leadledger.plans.response_time import response_bucket


def _one(spark, values, fn, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col(df.columns[0]))).collect()]


def test_day_first_then_iso_dates(spark):
    got = _one(spark, [
        "03.07.2023 10:15", "04.07.2023", "2023-07-03", "31.02.2024", "1.7.2023 9:05",
        "03.07.2023 10:15:30", "2023-07-03 08:00:01", "2024-13-01", "soon", "#N/A", None,
        " 03.07.2023", "03/07/2023", "1..2023", "..:", "03.07.2023 25:00",
    ], parse_day_first)
    assert got == [
        dt.datetime(2023, 7, 3, 10, 15), dt.datetime(2023, 7, 4), dt.datetime(2023, 7, 3), None,
        dt.datetime(2023, 7, 1, 9, 5), dt.datetime(2023, 7, 3, 10, 15, 30),
        dt.datetime(2023, 7, 3, 8, 0, 1), None, None, None, None, None, None, None, None, None,
    ]


def test_money_coercion_keeps_cleaning_zeroes(spark):
    got = _one(spark, ["€ 3.500,00", "1e3", "1,5", "nan", None, "1200.0", "-", "9", "n/a"], money_or_zero)
    assert got == [Decimal("0.00"), Decimal("1000.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("1200.00"), Decimal("0.00"), Decimal("9.00"),
                   Decimal("0.00")]


def test_whole_numbers_truncate_toward_zero(spark):
    got = _one(spark, ["12.7", "-12.9", "—", "1d", "nan", "12 min", None, "12 345", "760.0"],
               whole_number_or_zero)
    assert got == [12, -12, 0, 0, 0, 0, 0, 0, 760]


def test_lenient_money_reading(spark):
    got = _one(spark, ["-12,5 €", "€ 3.500,00", "600,00 €", "abc", None], parse_money_text)
    assert got == [Decimal("12.50"), None, Decimal("600.00"), None, None]


def test_flags(spark):
    got = _one(spark, ["ЛОЖЬ", "False", "1", "ИСТИНА", "True", "maybe", None, "0", "1.0"], normalize_flag)
    assert got == [0, 0, 1, 1, 1, None, None, 0, None]


def test_integer_text(spark):
    assert _one(spark, ["6", "6 months", "12", None, "+3", "4.0"], integer_text) == [6, None, 12, None, 3, None]


def test_strip_removes_unicode_white_space(spark):
    assert _one(spark, ["\tб1 ", " x ", "　y "], strip_text) == ["б1", "x", "y"]


def test_levels_accept_cyrillic_look_alikes(spark):
    got = _one(spark, ["\tб1 ", "Б2", "B1+", None, "а2", "В1", " b2 ", "С2", "native"], level_label)
    assert got == ["B1", "Undefined", "Undefined", "Undefined", "A2", "B1", "B2", "C2", "Undefined"]


def test_city_placeholders(spark):
    got = _one(spark, ["-", "—", "none", "None", " Berlin ", "NONE", None, "unknown"], city_label)
    assert got == ["Unknown", "Unknown", "Unknown", "Unknown", "Berlin", "NONE", "Unknown", "unknown"]


def test_owner_placeholders(spark):
    assert _one(spark, ["False", "nan", "None", "", "Anna", None], owner_label) == [
        "Undefined", "Undefined", "Undefined", "Undefined", "Anna", None]


def test_paid_flag_is_a_substring_test(spark):
    df = spark.createDataFrame(
        [("Unpaid", "0"), ("ОПЛАЧЕНО", "0"), ("Payment Done", "0"), ("Lost", "1"), (None, None),
         ("успешно закрыто", None)],
        "stage string, amount string",
    )
    got = [r[0] for r in df.select(is_paid(F.col("stage"), F.col("amount").cast("decimal(18,2)"))).collect()]
    assert got == [True, True, False, True, False, True]


def test_lost_flag(spark):
    df = spark.createDataFrame(
        [(None, "Call Delayed"), (None, "Lost"), ("Expensive", "Payment Done"), (None, "ОТКАЗ"), (None, None)],
        "reason string, stage string",
    )
    got = [r[0] for r in df.select(is_lost(F.col("reason"), F.col("stage"))).collect()]
    assert got == [False, True, True, True, False]


def test_half_even_rounding_on_scaled_doubles(spark):
    got = _one(spark, [0.125, 1.015, 2.675, 12.5], lambda c: round_half_even(c, 2), "x double")
    assert got == [0.12, 1.01, 2.68, 12.5]


def test_value_rules_at_their_edges(spark):
    texts = spark.createDataFrame([("01.02.2024 10:30:60", "45.9999999"), ("01.02.2024\n", "-7." + "9" * 40),
                                   ("01.02.2024 10:30:59", "1e3")], "moment string, number string")
    rows = texts.select(parse_day_first(F.col("moment")), whole_number_or_zero(F.col("number"))).collect()
    assert [r[0] is None for r in rows] == [True, True, False]
    assert [r[1] for r in rows] == [45, -7, 1000]
    share = spark.range(1).select(round_half_even(pct(F.lit(23), F.lit(160)), 2)).first()[0]
    assert share == 14.38


def test_text_that_ends_in_a_line_break_is_no_number_or_time(spark):
    assert _one(spark, ["12", "12\n", "+7", "7\r\n"], integer_text) == [12, None, 7, None]
    assert _one(spark, ["1", "1\n", "False"], normalize_flag) == [1, None, 0]
    assert _one(spark, ["00:10:00", "00:10:00\n"], response_bucket) == ["within_60", "unknown"]
