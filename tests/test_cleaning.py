"""Cleaners on hand-written exports: dedup order, chronology, idempotence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadledger.plans import cleaning
from leadledger.schemas import RAW_CALLS, RAW_CONTACTS, RAW_DEALS, RAW_SPEND
from leadledger.sources.tables import read_raw

from compare import assert_same_rows


def _calls(spark, rows):
    return spark.createDataFrame(rows, RAW_CALLS)


def _call(seq, cid, contact, duration="60", start="03.07.2023 10:15"):
    return (seq, cid, contact, "Anna", start, duration, "Attended", "Outbound", "Completed", "0",
            "+00 1", None)


def test_first_call_in_file_order_survives_across_contacts(spark):
    raw = _calls(spark, [_call(2, "a", "C2"), _call(1, "b", "C1"), _call(3, "c", "C3", duration="61")])
    out = {r.call_id: r for r in cleaning.clean_calls(raw).collect()}
    assert set(out) == {"b", "c"}
    assert out["b"].contact_id == "C1" and out["b"].row_seq == 1


def test_typed_values_decide_duplicates(spark):
    raw = _calls(spark, [_call(5, "x", "C1", duration="60"), _call(4, "y", "C1", duration="60.0")])
    assert [r.call_id for r in cleaning.clean_calls(raw).collect()] == ["y"]


def test_call_defaults_and_types(spark):
    raw = _calls(spark, [(1, "a", None, None, "31.02.2024 10:00", None, None, None, None, "ИСТИНА", None, None)])
    r = cleaning.clean_calls(raw).collect()[0]
    assert (r.call_start_time, r.duration_seconds, r.call_status, r.call_type, r.scheduled_in_crm) == (
        None, 0, "Not Answered", "Unknown", 1)


def _deal(seq, did, created, closing, stage="Lost", amount=None, reason=None, city=None, product=None):
    return (seq, did, "C1", "Anna", "Anna", created, closing, stage, "A - Hot", reason, "Search Ads",
            None, None, None, None, product, "Morning", None, city, "A1", "6", None, amount, "1000", "00:10:00")


def test_chronology_rule(spark):
    raw = spark.createDataFrame([
        _deal(1, "d1", "03.07.2023 10:15", "03.07.2023"),
        _deal(2, "d2", None, "03.07.2023"),
        _deal(3, "d3", None, None, stage="Call Delayed"),
        _deal(4, "d4", "03.07.2023", "03.07.2023", stage="Payment Done"),
        _deal(5, "d5", "03.07.2023 10:15", "junk"),
    ], RAW_DEALS)
    kept = sorted(r.deal_id for r in cleaning.clean_deals(raw).collect())
    assert kept == ["d3", "d4", "d5"]


def test_deal_defaults_keep_lost_reason_null(spark):
    raw = spark.createDataFrame([_deal(1, "d1", "03.07.2023", None, stage=None, amount="€ 1.200,00")], RAW_DEALS)
    r = cleaning.clean_deals(raw).collect()[0]
    assert (r.stage, r.city, r.product, r.lost_reason, float(r.initial_amount_paid)) == (
        "Unknown", "Unknown", "Not Specified", None, 0.0)
    assert r.created_time == dt.datetime(2023, 7, 3)


def test_spend_is_a_set(spark):
    raw = spark.createDataFrame([
        ("01.07.2023", "Ads", "c1", "100", "5", "6.91"),
        ("01.07.2023", "Ads", "c1", "100", "5", "6.91"),
        ("01.07.2023", "Ads", "c1", "100", "5", "6.92"),
        ("2023-07-01", "Ads", "c1", "100.0", "5", "6.910"),
        (None, None, None, "12 345", None, "12,08"),
    ], RAW_SPEND)
    rows = cleaning.clean_spend(raw).collect()
    assert len(rows) == 3
    assert sorted(float(r.spend) for r in rows) == [0.0, 6.91, 6.92]


def test_cleaning_is_idempotent_on_real_rows(spark, small_tables):
    for name, clean, schema in [
        ("crm_calls", cleaning.clean_calls, RAW_CALLS),
        ("crm_contacts", cleaning.clean_contacts, RAW_CONTACTS),
        ("crm_deals", cleaning.clean_deals, RAW_DEALS),
        ("ad_spend", cleaning.clean_spend, RAW_SPEND),
    ]:
        once = clean(read_raw(spark, small_tables, name))
        twice = clean(once)
        assert_same_rows(once.collect(), twice.collect(), name)


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    raw = read_raw(spark, small_tables, "crm_deals")
    a = cleaning.clean_deals(raw).collect()
    b = cleaning.clean_deals(raw.repartition(7, F.rand(3))).collect()
    assert_same_rows(a, b, "clean_deals")


def test_cleaning_report_counts(spark):
    raw = _calls(spark, [_call(1, "a", "C1"), _call(2, "b", "C1"), _call(3, "c", "C1", duration="5")])
    report = cleaning.cleaning_report([("calls", raw, cleaning.clean_calls(raw))]).collect()[0]
    assert (report.rows_before, report.rows_after, report.rows_deleted, report.drop_pct) == (3, 2, 1, 33.3)
    empty = raw.limit(0)
    r0 = cleaning.cleaning_report([("calls", empty, cleaning.clean_calls(empty))]).collect()[0]
    assert (r0.rows_before, r0.drop_pct) == (0, 0.0)


def test_export_headers_are_normalized(spark):
    df = spark.createDataFrame(
        [("1", "Anna", "01.07.2023", "02.07.2023 10:00", "x")],
        "` Id ` string, `Created By` string, `Created Time` string, `Created_Time` string, extra string",
    )
    out = cleaning.normalize_columns(df, {"deal_id": ["Id"], "deal_owner_name": ["Deal Owner Name", "Created By"],
                                          "created_time": ["Created_Time", "Created Time"],
                                          "stage": ["Stage"]})
    assert out.columns == ["deal_id", "deal_owner_name", "created_time", "stage", "extra"]
    r = out.collect()[0]
    assert (r.deal_id, r.deal_owner_name, r.created_time, r.stage, r.extra) == (
        "1", "Anna", "02.07.2023 10:00", None, "x")
