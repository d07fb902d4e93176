"""Streams and merges fed in several files, with late rows and restarts."""

from __future__ import annotations

import contextlib
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from leadledger.operators.upsert import merge_rows, read_stored
from leadledger.plans import cleaning, reports
from leadledger.plans.timeseries import MONTH_COUNTS, monthly_deal_counts, monthly_totals_to_calendar
from leadledger.schemas import CLEAN_CALLS, CLEAN_DEALS, DEAL_IDS
from leadledger.sources.tables import read_raw
from leadledger.streaming import cleaners, dashboard

from compare import assert_same_rows


def _split_export(tables_dir: str, name: str, folder: str, parts: int, order: list[int]) -> list[str]:
    """Write ``name`` as ``parts`` files of consecutive rows, in the given arrival order.

    Files written later hold earlier rows, so duplicates with a smaller
    position in the export arrive after their later copies.
    """
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    if "row_seq" in table.column_names:
        table = table.sort_by("row_seq")
    paths = []
    for rank, k in enumerate(order):
        piece = table.slice(bounds[k], bounds[k + 1] - bounds[k])
        path = os.path.join(folder, f"{name}_{rank:03d}.parquet")
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + rank, 1_700_000_000 + rank))
        paths.append(path)
    return paths


def test_calls_stream_with_late_rows_equals_batch_clean(spark, small_tables, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    _split_export(small_tables, "crm_calls", folder, 3, [2, 0, 1])
    table = os.path.join(scratch_dir, "calls")
    q = cleaners.clean_calls_stream(spark, folder, table, os.path.join(scratch_dir, "cp"),
                                    max_files_per_trigger=1)
    q.awaitTermination()
    expected = cleaning.clean_calls(read_raw(spark, small_tables, "crm_calls"))
    assert_same_rows(read_stored(spark, table, CLEAN_CALLS).collect(), expected.collect(), "calls")


def test_calls_stream_restart_gives_the_same_table(spark, small_tables, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(staging)
    os.makedirs(folder)
    paths = _split_export(small_tables, "crm_calls", staging, 3, [1, 2, 0])
    table = os.path.join(scratch_dir, "calls")
    cp = os.path.join(scratch_dir, "cp")
    for p in paths[:2]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    cleaners.clean_calls_stream(spark, folder, table, cp, max_files_per_trigger=1).awaitTermination()
    os.link(paths[2], os.path.join(folder, os.path.basename(paths[2])))
    cleaners.clean_calls_stream(spark, folder, table, cp, max_files_per_trigger=1).awaitTermination()
    # A third run finds nothing new and changes nothing.
    cleaners.clean_calls_stream(spark, folder, table, cp).awaitTermination()
    expected = cleaning.clean_calls(read_raw(spark, small_tables, "crm_calls"))
    assert_same_rows(read_stored(spark, table, CLEAN_CALLS).collect(), expected.collect(), "calls")


def test_spend_stream_appends_each_line_once(spark, odd_tables, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    _split_export(odd_tables, "ad_spend", folder, 4, [3, 1, 0, 2])
    table = os.path.join(scratch_dir, "spend")
    cleaners.spend_dedup_stream(spark, folder, table, os.path.join(scratch_dir, "cp"),
                                max_files_per_trigger=1).awaitTermination()
    got = cleaners.read_spend_table(spark, table)
    expected = cleaning.clean_spend(read_raw(spark, odd_tables, "ad_spend"))
    assert got.count() == got.distinct().count()
    assert_same_rows(got.collect(), expected.collect(), "spend")


def test_monthly_counts_stream_updates_earlier_months(spark, odd_tables, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    _split_export(odd_tables, "crm_deals", folder, 3, [2, 1, 0])
    table = os.path.join(scratch_dir, "months")
    cleaners.monthly_deal_counts_stream(spark, folder, table, os.path.join(scratch_dir, "cp"),
                                        max_files_per_trigger=1).awaitTermination()
    got = monthly_totals_to_calendar(read_stored(spark, table, MONTH_COUNTS))
    expected = monthly_deal_counts(cleaning.clean_deals(read_raw(spark, odd_tables, "crm_deals")))
    assert_same_rows(got.collect(), expected.collect(), "months")


def test_dashboard_stream_equals_batch_dashboard(spark, odd_tables, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    _split_export(odd_tables, "crm_deals", folder, 2, [1, 0])
    _split_export(odd_tables, "ad_spend", folder, 2, [0, 1])
    out = os.path.join(scratch_dir, "out")
    cleaners.kpi_dashboard_stream(spark, folder, out, os.path.join(scratch_dir, "cp"),
                                  max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "dashboard"))
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, odd_tables, "crm_deals")))
    spend = cleaning.clean_spend(read_raw(spark, odd_tables, "ad_spend"))
    assert_same_rows(got.collect(), reports.kpi_dashboard(deals, spend).collect(), "dashboard")


def test_streams_read_exports_stored_as_folders(spark, odd_tables, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    for name in ("crm_deals", "ad_spend"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
        table = pq.read_table(os.path.join(odd_tables, f"{name}.parquet"))
        half = table.num_rows // 2
        for k, piece in enumerate((table.slice(half), table.slice(0, half))):
            pq.write_table(piece, os.path.join(folder, f"{name}.parquet", f"part-{k}.parquet"))
    cleaners.kpi_dashboard_stream(spark, folder, scratch_dir, os.path.join(scratch_dir, "cp")).awaitTermination()
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, odd_tables, "crm_deals")))
    expected = reports.kpi_dashboard(deals, cleaning.clean_spend(read_raw(spark, odd_tables, "ad_spend")))
    assert_same_rows(read_stored(spark, os.path.join(scratch_dir, "dashboard")).collect(), expected.collect(), "kpi")


def test_merging_ranges_in_any_order_and_twice(spark, odd_tables, scratch_dir):
    raw = read_raw(spark, odd_tables, "crm_deals")
    valid = cleaning.type_deals(raw)
    valid = valid.where(cleaning.chronology_ok(valid["created_time"], valid["closing_date"]))
    table = os.path.join(scratch_dir, "deals")
    cut_a, cut_b = 2000, 4000
    pieces = [valid.where(valid.row_seq >= cut_b), valid.where(valid.row_seq < cut_a),
              valid.where((valid.row_seq >= cut_a) & (valid.row_seq < cut_b))]
    for piece in pieces + [pieces[1]]:
        merge_rows(spark, piece, table, DEAL_IDS)
    expected = cleaning.clean_deals(raw)
    assert_same_rows(read_stored(spark, table, CLEAN_DEALS).collect(), expected.collect(), "deals")


def test_spend_and_dashboard_streams_survive_a_restart(spark, odd_tables, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(staging)
    os.makedirs(folder)
    deal_files = _split_export(odd_tables, "crm_deals", staging, 2, [1, 0])
    spend_files = _split_export(odd_tables, "ad_spend", staging, 2, [1, 0])
    spend_table = os.path.join(scratch_dir, "spend")
    out = os.path.join(scratch_dir, "out")

    def arrive(paths):
        for p in paths:
            os.link(p, os.path.join(folder, os.path.basename(p)))

    def run_both():
        cleaners.spend_dedup_stream(spark, folder, spend_table, os.path.join(scratch_dir, "cp_spend"),
                                    max_files_per_trigger=1).awaitTermination()
        cleaners.kpi_dashboard_stream(spark, folder, out, os.path.join(scratch_dir, "cp_kpi"),
                                      max_files_per_trigger=1).awaitTermination()

    arrive([deal_files[0], spend_files[0]])
    run_both()
    arrive([deal_files[1], spend_files[1]])
    run_both()
    run_both()  # nothing new: nothing changes
    got_spend = cleaners.read_spend_table(spark, spend_table)
    expected_spend = cleaning.clean_spend(read_raw(spark, odd_tables, "ad_spend"))
    assert got_spend.count() == expected_spend.count()
    assert_same_rows(got_spend.collect(), expected_spend.collect(), "spend")
    deals = cleaning.enrich_deals(cleaning.clean_deals(read_raw(spark, odd_tables, "crm_deals")))
    got = spark.read.parquet(os.path.join(out, "dashboard"))
    assert_same_rows(got.collect(), reports.kpi_dashboard(deals, expected_spend).collect(), "dashboard")


def test_dashboard_follows_every_batch_and_a_stop_at_any_step(spark, odd_tables, scratch_dir, monkeypatch):
    deals = cleaning.type_deals(read_raw(spark, odd_tables, "crm_deals"))
    deals = deals.where(cleaning.chronology_ok(deals["created_time"], deals["closing_date"])).persist()
    spend = cleaning.type_spend(read_raw(spark, odd_tables, "ad_spend")).persist()
    out, replace, stops = os.path.join(scratch_dir, "out"), dashboard.replace_rows, iter([2, 3, 1])

    def stop_after(steps: int):
        left = iter(range(steps))

        def replace_or_stop(*args, **options):
            if next(left, None) is None:
                raise RuntimeError("stopped")
            replace(*args, **options)

        return replace_or_stop

    # Later rows come first, so that survivors and their ids change.
    for low, high in ((3000, 10**9), (2990, 3000), (0, 2990)):
        batch = deals.where(deals.row_seq.between(low, high - 1)), spend.where(spend.impressions % 3 == low % 3)
        monkeypatch.setattr(dashboard, "replace_rows", stop_after(next(stops)))
        with contextlib.suppress(RuntimeError):
            dashboard.update_dashboard(spark, out, *batch)
        monkeypatch.setattr(dashboard, "replace_rows", replace)
        dashboard.update_dashboard(spark, out, *batch)
        stored = [read_stored(spark, os.path.join(out, name)) for name in ("deals", "spend")]
        expected = reports.kpi_dashboard(cleaning.enrich_deals(stored[0]), stored[1])
        assert_same_rows(read_stored(spark, os.path.join(out, "dashboard")).collect(), expected.collect(), str(low))
