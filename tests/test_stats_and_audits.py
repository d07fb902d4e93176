"""Queries without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from leadledger import runs
from leadledger.plans import approximate, audits, cleaning, growth, response_time
from leadledger.schemas import RAW_DATE_COLUMNS
from leadledger.sources.tables import read_raw

DAY_FIRST = re.compile(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$")


def _py_parse(text):
    if text is None:
        return None, False
    for pattern, order, iso in ((DAY_FIRST, (3, 2, 1), False), (ISO, (1, 2, 3), True)):
        m = pattern.match(text)
        if m:
            try:
                y, mo, d = (int(m.group(i)) for i in order)
                h, mi, s = (int(m.group(i) or 0) for i in (4, 5, 6))
                return dt.datetime(y, mo, d, h, mi, s), iso
            except ValueError:
                return None, False
    return None, False


def test_unparseable_dates_audit_matches_python(spark, odd_tables):
    raws = {t: read_raw(spark, odd_tables, t) for t, _ in RAW_DATE_COLUMNS}
    got = {(r.table_name, r.column_name): r for r in audits.unparseable_dates_audit(raws).collect()}
    for table, column in RAW_DATE_COLUMNS:
        values = [r[0] for r in raws[table].select(column).collect()]
        parsed = [_py_parse(v) for v in values]
        row = got[(table, column)]
        assert row.non_null_cells == sum(v is not None for v in values)
        assert row.unparseable_cells == sum(v is not None and p is None for v, (p, _) in zip(values, parsed))
        assert row.iso_cells == sum(p is not None and iso for p, iso in parsed)
        times = [p for p, _ in parsed if p is not None]
        assert (row.min_time, row.max_time) == ((min(times), max(times)) if times else (None, None))


def test_chi_square_matches_the_formula(spark, odd_tables):
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, odd_tables, "crm_deals")))
    row = response_time.response_time_chi_square(deals).collect()[0]
    a, b, c, d = row.within_paid, row.within_unpaid, row.over_paid, row.over_unpaid
    n = a + b + c + d
    cells = ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d))
    chi = sum((o - r * k / n) ** 2 / (r * k / n) for o, r, k in cells)
    assert row.chi_square == pytest.approx(chi)
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(chi / 2)))


def test_chi_square_is_null_without_both_buckets(spark):
    deals = spark.createDataFrame([("D1", "00:10:00", True), ("D2", "00:20:00", False)],
                                  "deal_id string, sla string, is_paid boolean")
    row = response_time.response_time_chi_square(deals).collect()[0]
    assert (row.over_paid, row.chi_square, row.p_value) == (0, None, None)


def test_response_buckets(spark):
    df = spark.createDataFrame([("01:00:00",), ("01:00:01",), ("25:10:00",), ("1:5:00",), (None,),
                                ("00:61:00",)], "sla string")
    got = [r[0] for r in df.select(response_time.response_bucket(F.col("sla"))).collect()]
    assert got == ["within_60", "over_60", "over_60", "unknown", "unknown", "unknown"]


def test_approximate_counts_and_quantiles_stay_in_bounds(spark, small_tables):
    deals = runs._enriched(spark, small_tables)
    exact = runs.kpi_dashboard(spark, small_tables).collect()[0]
    approx = approximate.approx_kpi_counts(deals).collect()[0]
    assert abs(approx.leads - exact.leads) <= 0.05 * exact.leads
    assert abs(approx.buyers - exact.buyers) <= 0.05 * exact.buyers
    calls = runs._calls(spark, small_tables)
    durations = sorted(r[0] for r in calls.select("duration_seconds").collect())
    n = len(durations)
    seg = {r.segment: r for r in approximate.approx_call_duration_segments(calls).collect()}
    cut = seg["long"].lower_bound
    assert cut in durations
    ranks = [i for i, v in enumerate(durations) if v == cut]
    assert min(abs(i - 0.99 * n) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1
    assert seg["long"].calls == sum(d > cut for d in durations)
    assert seg["normal"].calls == sum(90 <= d <= cut for d in durations)


def test_ltv_to_cac_by_hand(spark):
    deals = spark.createDataFrame(
        [("A", True, 100, 1000), ("B", True, 300, 1000), ("C", False, 0, 500), ("B", True, 300, 1000)],
        "deal_id string, is_paid boolean, initial_amount_paid int, offer_total_amount int",
    ).select("deal_id", "is_paid", F.col("initial_amount_paid").cast("decimal(18,2)").alias("initial_amount_paid"),
             F.col("offer_total_amount").cast("decimal(18,2)").alias("offer_total_amount"))
    spend = spark.createDataFrame([(40,), (40,)], "spend int").select(F.col("spend").cast("decimal(18,2)"))
    rows = {r.ltv_basis: r for r in growth.ltv_to_cac(deals, spend).collect()}
    assert rows["first_payment"].buyers == 2
    assert rows["first_payment"].ltv == pytest.approx(350.0)
    assert rows["first_payment"].cac == pytest.approx(40.0)
    assert rows["offer_total"].ltv_to_cac == pytest.approx(25.0)


def test_growth_hypotheses_by_hand(spark):
    # Ann converts 2 of 4 deals, Bob 1 of 1; the deal without owner and D4's second row count for the totals only.
    rows = [("D1", "Ann", "00:10:00", True, 100), ("D2", "Ann", "00:20:00", True, 300), ("D3", "Ann", "02:00:00", False, 0),
            ("D4", "Ann", "03:00:00", False, 0), ("D5", "Bob", "04:00:00", True, 200), ("D4", None, None, False, 0)]
    deals = spark.createDataFrame(rows, "deal_id string, deal_owner_name string, sla string, is_paid boolean, amount int").select(
        "*", F.col("amount").cast("decimal(18,2)").alias("initial_amount_paid"),
        F.when(F.col("deal_id") == "D3", "Lost").otherwise("Call Delayed").alias("stage"), F.lit(None).cast("string").alias("lost_reason"))
    spend = spark.createDataFrame([(150,)], "spend int").select(F.col("spend").cast("decimal(18,2)"))
    found = {r.name: r for r in growth.growth_hypotheses(spark.range(10), deals, spend, 0.5).collect()}
    values = {name: r.value for name, r in found.items() if r.row_kind == "metric"}
    assert values == pytest.approx({
        "contacts": 10, "leads": 5, "contact_to_lead_pct": 50, "conversion_pct": 60, "buyers": 3, "arpu": 200, "revenue": 600,
        "spend": 150, "romi_pct": 300, "cac": 50})
    extra = {name: (r.extra_paid, r.extra_revenue) for name, r in found.items() if r.row_kind == "hypothesis"}
    # Late answers: 3 deals at 1/3 instead of 1. Owners: Ann's 4 deals at 75 % instead of 50 %.
    assert extra["answer_within_60"] == pytest.approx((2, 400))
    assert extra["owners_to_benchmark"] == pytest.approx((1, 200))
    assert extra["rework_lost_deals"] == pytest.approx((0.3, 60))


def test_growth_hypotheses_read_deals_once_and_do_not_multiply_rows(spark, small_tables):
    plan = runs.growth_hypotheses(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "crm_deals" not in plan
