"""Reports on small hand-written tables that exercise their irregular rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadledger.plans import charts, cleaning, reports, timeseries
from leadledger.schemas import RAW_CALLS, RAW_CONTACTS, RAW_DEALS, RAW_SPEND


def _deals(spark, rows):
    """rows: dicts of raw deal fields; missing fields are null."""
    names = [f.name for f in RAW_DEALS.fields]
    data = []
    for i, r in enumerate(rows, start=1):
        base = {"row_seq": i, "deal_id": f"D{i}", "created_by": "Anna"}
        base.update(r)
        data.append(tuple(base.get(n) for n in names))
    return cleaning.enrich_deals(cleaning.clean_deals(spark.createDataFrame(data, RAW_DEALS)))


def _contacts(spark, owners):
    data = [(i, f"C{i}", o, "01.07.2023 10:00", None) for i, o in enumerate(owners, start=1)]
    return cleaning.clean_contacts(spark.createDataFrame(data, RAW_CONTACTS))


def _spend(spark, rows):
    return cleaning.clean_spend(spark.createDataFrame(rows, RAW_SPEND))


def _calls(spark, durations):
    data = [(i, f"L{i}", "C1", "Anna", f"0{1 + i % 9}.07.2023 10:00", str(d), "Attended", "Outbound",
             None, None, None, None) for i, d in enumerate(durations, start=1)]
    return cleaning.clean_calls(spark.createDataFrame(data, RAW_CALLS))


def test_scorecard_total_mixes_listed_and_unlisted_owners(spark):
    contacts = _contacts(spark, ["A", "A"])
    deals = _deals(spark, [
        {"deal_owner_name": "A", "stage": "Payment Done", "initial_amount_paid": "100"},
        {"deal_owner_name": "B", "stage": "Payment Done", "initial_amount_paid": "300"},
    ])
    rows = {r.row_kind: r for r in reports.manager_scorecard(contacts, deals).collect()}
    a, total = rows["detail"], rows["total"]
    assert a.owner == "A" and a.revenue_share_pct == pytest.approx(25.0)
    assert total.revenue == 400 and total.sales == 1 and total.avg_check == pytest.approx(400.0)
    assert total.position == 2 and total.efficiency is None


def test_geo_unknown_is_one_row_and_never_ranked(spark):
    deals = _deals(spark, [
        {"city": "Unknown"}, {"city": "unknown"}, {"city": "-"},
        {"city": "Berlin", "initial_amount_paid": "10"}, {"city": "Hamburg", "initial_amount_paid": "20"},
    ])
    rows = reports.geo_report(deals).collect()
    kinds = [(r.row_kind, r.city, r.deals) for r in sorted(rows, key=lambda r: r.position)]
    assert kinds == [("detail", "Hamburg", 1), ("detail", "Berlin", 1), ("unknown", "Unknown", 3),
                     ("total", None, 5)]
    assert len(charts.top_cities(deals).collect()) == 2


def test_ties_at_the_cut_keep_the_smaller_key(spark):
    deals = _deals(spark, [{"city": c, "initial_amount_paid": "10"} for c in ["Zell", "Aach", "Mainz"]])
    detail = [r.city for r in reports.geo_report(deals, k=2).collect() if r.row_kind == "detail"]
    assert sorted(detail) == ["Aach", "Mainz"]


def test_monthly_counts_fill_empty_months(spark):
    deals = _deals(spark, [{"created_time": "31.07.2023 23:00"}, {"created_time": "01.10.2023"},
                           {"created_time": None}])
    got = [(r.month_end, r.deals) for r in timeseries.monthly_deal_counts(deals).orderBy("month_end").collect()]
    assert got == [(dt.date(2023, 7, 31), 1), (dt.date(2023, 8, 31), 0), (dt.date(2023, 9, 30), 0),
                   (dt.date(2023, 10, 31), 1)]


def test_segments_can_overlap(spark):
    rows = {r.segment: r for r in reports.call_duration_segments(_calls(spark, [10, 20, 30])).collect()}
    assert (rows["short"].calls, rows["long"].calls, rows["normal"].calls) == (3, 1, 0)
    assert rows["normal"].mean_duration is None


def test_exact_quantile_interpolates(spark):
    calls = _calls(spark, [0, 10, 20, 100])
    p99 = calls.agg(reports.call_p99(calls).alias("p")).collect()[0].p
    assert p99 == pytest.approx(97.6)


def test_statistics_mode_takes_smallest_on_tie(spark):
    spend = _spend(spark, [(f"0{i}.07.2023", "S", "c", str(v), "1", "1") for i, v in
                           enumerate([3, 3, 1, 1, 2], start=1)])
    r = [x for x in reports.column_stats(spend, "spend", ["impressions"]).collect()][0]
    assert (r.mean, r.median, r.mode, r.value_range, r.stddev) == (2.0, 2.0, 1.0, 2.0, 1.0)


def test_funnel_step_may_exceed_100(spark):
    deals = _deals(spark, [{"term": t} for t in ("a", "b", "c")])
    rows = reports.sales_funnel(_contacts(spark, ["A", "B"]), deals).collect()
    assert [r.pct_of_previous for r in sorted(rows, key=lambda r: r.step)][1] == pytest.approx(150.0)


def test_buyers_depend_on_the_report(spark):
    deals = _deals(spark, [
        {"deal_id": "1", "stage": "Payment Done", "initial_amount_paid": "10", "source": "S", "term": "a"},
        {"deal_id": "1", "stage": "Payment Done", "initial_amount_paid": "20", "source": "S", "term": "b"},
        {"deal_id": None, "stage": "Payment Done", "initial_amount_paid": "30", "source": "S", "term": "c"},
    ])
    spend = _spend(spark, [("01.07.2023", "S", "c", "1", "1", "90")])
    assert reports.kpi_dashboard(deals, spend).collect()[0].buyers == 1
    totals = [r for r in reports.product_unit_economics(deals, spend).collect() if r.row_kind == "total"]
    assert totals[0].buyers == 2
    assert charts.cac_by_source(deals, spend).collect()[0].customers == 3


def test_zero_spend_gives_null_source_romi_and_zero_dashboard_romi(spark):
    deals = _deals(spark, [{"source": "Organic", "initial_amount_paid": "100"}])
    spend = _spend(spark, [("01.07.2023", "Ads", "c", "1", "1", "0")])
    romi = {r.source: r.romi_pct for r in reports.romi_by_source(deals, spend).collect()}
    assert romi["Organic"] is None
    empty = spend.limit(0)
    assert reports.kpi_dashboard(deals, empty).collect()[0].romi_pct == 0.0


def test_null_quality_is_a_group_but_not_charted(spark):
    deals = _deals(spark, [{"quality": None}, {"quality": "A - Hot"}])
    assert None in [r.quality for r in reports.conversion_by_quality(deals).collect()]
    assert [r.quality for r in charts.quality_distribution(deals).collect()] == ["A - Hot"]


def test_level_scores_order_undefined_and_total_last(spark):
    deals = _deals(spark, [{"level_of_deutsch": v, "stage": s} for v, s in
                           [("A1", "Payment Done"), ("A1", "Lost"), ("b2 ", "Paid"), ("Б2", "Lost")]])
    got = [(r.position, r.row_kind, r.level) for r in
           sorted(reports.level_value_score(deals).collect(), key=lambda r: r.position)]
    assert got == [(1, "detail", "B2"), (2, "detail", "A1"), (3, "detail", "Undefined"), (4, "total", None)]


def test_positions_are_distributed_and_dense(spark):
    from leadledger.operators.ordering import number_rows

    df = spark.range(0, 1000).repartition(13).select((F.col("id") * 7 % 1000).alias("v"))
    got = number_rows(df, [F.col("v").desc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 1001))
    assert [r.v for r in got] == sorted((r.v for r in got), reverse=True)


def test_stage_durations_match_brute_force(spark):
    # Made-up deals: null stage and owner, a missing creation date, a close
    # under 24 hours that still crosses midnight, and open deals.
    deals = _deals(spark, [
        {"stage": "New", "deal_owner_name": "A", "created_time": "01.07.2023 23:00", "closing_date": "02.07.2023"},
        {"stage": "New", "deal_owner_name": "A", "created_time": "01.07.2023 10:00", "closing_date": "11.07.2023"},
        {"stage": "New", "deal_owner_name": "A", "created_time": "05.07.2023 10:00"},
        {"stage": "New", "deal_owner_name": "A", "created_time": "03.07.2023 09:00"},
        {"stage": "New", "deal_owner_name": None, "created_time": "03.07.2023 10:00", "closing_date": "04.07.2023"},
        {"stage": None, "deal_owner_name": "A", "closing_date": "04.07.2023"},
    ])
    rows = deals.select("stage", "deal_owner_name", "created_time", "closing_date").collect()
    expected = {}
    for r in rows:
        g = expected.setdefault((r.stage, r.deal_owner_name), {"deals": 0, "days": [], "open": []})
        g["deals"] += 1
        if r.created_time is not None and r.closing_date is not None:
            g["days"].append((r.closing_date.date() - r.created_time.date()).days)
        if r.closing_date is None:
            g["open"].append(r.created_time)
    got = {(r.stage, r.owner): r for r in reports.deal_stage_durations(deals).collect()}
    assert set(got) == set(expected)
    for key, g in expected.items():
        r, days = got[key], sorted(g["days"])
        assert (r.deals, r.closed_deals, r.open_deals) == (g["deals"], len(days), len(g["open"]))
        if days:
            mid = (days[(len(days) - 1) // 2] + days[len(days) // 2]) / 2
            assert (r.mean_days_to_close, r.median_days_to_close, r.max_days_to_close) == (
                pytest.approx(sum(days) / len(days)), pytest.approx(mid), max(days))
        else:
            assert r.mean_days_to_close is None and r.max_days_to_close is None
        opened = [t for t in g["open"] if t is not None]
        assert r.oldest_open_created == (min(opened) if opened else None)
    assert got[("New", "A")].median_days_to_close == pytest.approx(5.5)
    assert got[("New", None)].max_days_to_close == 1
