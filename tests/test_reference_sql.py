"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from leadledger import runs
from leadledger.plans.reference_sql import available, reference_sql

from compare import assert_same_rows

RAW = ("crm_calls", "crm_contacts", "crm_deals", "ad_spend")
QUERIES = [n for n in available() if hasattr(runs, n)]


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_small(small_tables):
    return _duck(small_tables)


@pytest.fixture(scope="module")
def duck_odd(odd_tables):
    return _duck(odd_tables)


def _check(spark, tables_dir, con, name):
    df = getattr(runs, name)(spark, tables_dir)
    result = con.execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall(), name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, small_tables, duck_small, name):
    _check(spark, small_tables, duck_small, name)


ODD = [
    "clean_calls", "clean_contacts", "clean_deals", "clean_spend", "kpi_dashboard",
    "romi_by_source", "manager_scorecard", "geo_report", "level_value_score", "numeric_profile",
    "call_duration_segments", "raw_null_token_audit", "money_text_audit", "deal_hidden_duplicates",
    "call_hidden_duplicates", "lost_reasons", "monthly_romi", "product_unit_economics",
    "deal_stage_durations", "contact_response_sla", "contact_history", "deal_call_effort",
    "lead_handover_matrix", "customer_revenue_cohorts", "call_attempts_until_reached", "deal_owner_workload",
    "allocate_spend_to_deals",
]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, duck_odd, name):
    _check(spark, odd_tables, duck_odd, name)


def test_full_run_writes_the_rows_of_each_report(spark, small_tables, duck_small):
    index = runs.full_analysis_run(spark, small_tables).collect()
    known = [r for r in index if r.report_name in QUERIES]
    assert len(index) == 24 and len(known) >= 20
    for r in known:
        written = spark.read.parquet(r.path).collect()
        assert len(written) == r.rows
        assert_same_rows(written, duck_small.execute(reference_sql(r.report_name)).fetchall(), r.report_name)
