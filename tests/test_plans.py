"""Physical plans: one dedup shuffle per cleaner, pruned scans, no Python on data rows."""

from __future__ import annotations

import contextlib
import io

from leadledger import runs
from leadledger.plans import cleaning, reports
from leadledger.sources.tables import read_raw


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _count(plan: str, needle: str) -> int:
    return plan.count(needle)


def test_each_cleaner_has_one_dedup_shuffle(spark, small_tables):
    for name, clean in (("crm_calls", cleaning.clean_calls), ("crm_contacts", cleaning.clean_contacts),
                        ("crm_deals", cleaning.clean_deals), ("ad_spend", cleaning.clean_spend)):
        plan = _plan(clean(read_raw(spark, small_tables, name)))
        assert _count(plan, "Exchange") == 1, (name, plan)


def test_no_python_udf_on_data_rows(spark, small_tables):
    for name in ("kpi_dashboard", "romi_by_source", "manager_scorecard", "geo_report",
                 "call_duration_segments", "numeric_profile", "monthly_romi", "lost_reasons"):
        plan = _plan(getattr(runs, name)(spark, small_tables))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, small_tables):
    spend = cleaning.clean_spend(read_raw(spark, small_tables, "ad_spend"))
    plan = _plan(spend.groupBy("source").count())
    # The spend cleaner needs every column (they form the dedup key) ...
    assert "ReadSchema: struct<spend_date:string,source:string,campaign:string" in plan
    raw_calls = read_raw(spark, small_tables, "crm_calls")
    plan = _plan(raw_calls.where(raw_calls.call_status == "Missed").select("call_id"))
    # ... while a narrow question reads two columns, with the filter pushed down.
    assert "ReadSchema: struct<call_id:string,call_status:string>" in plan
    assert "PushedFilters: [IsNotNull(call_status), EqualTo(call_status,Missed)]" in plan


def test_global_values_are_scalar_subqueries_not_joins(spark, small_tables):
    deals = runs._enriched(spark, small_tables)
    spend = runs._spend(spark, small_tables)
    plan = _plan(reports.kpi_dashboard(deals, spend))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan
