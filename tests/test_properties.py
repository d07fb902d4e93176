"""Cross-report identities and randomized checks of the column functions."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadledger import runs
from leadledger.functions import parse_day_first
from leadledger.plans import reports


def test_geo_parts_add_up_to_the_total(spark, odd_tables):
    rows = runs.geo_report(spark, odd_tables).collect()
    total = [r for r in rows if r.row_kind == "total"][0]
    parts = [r for r in rows if r.row_kind != "total"]
    assert sum(r.deals for r in parts) == total.deals
    assert sum(r.paid for r in parts) == total.paid
    assert sum(r.revenue for r in parts) == total.revenue


def test_revenue_agrees_across_reports(spark, odd_tables):
    kpi = runs.kpi_dashboard(spark, odd_tables).collect()[0]
    geo_total = [r for r in runs.geo_report(spark, odd_tables).collect() if r.row_kind == "total"][0]
    assert geo_total.revenue == kpi.revenue
    deals = runs._enriched(spark, odd_tables)
    null_source = deals.where(F.col("source").isNull()).agg(F.sum("initial_amount_paid")).first()[0] or 0
    romi_total = [r for r in runs.romi_by_source(spark, odd_tables).collect() if r.row_kind == "total"][0]
    assert romi_total.revenue == kpi.revenue - null_source
    assert romi_total.spend == kpi.spend


def test_positions_are_a_permutation(spark, odd_tables):
    for name in ("conversion_by_source", "lost_reasons", "spend_by_source", "manager_scorecard",
                 "romi_by_source", "call_activity_by_owner", "sales_funnel_by_owner"):
        positions = sorted(r.position for r in getattr(runs, name)(spark, odd_tables).collect())
        assert positions == list(range(1, len(positions) + 1)), name


def test_shares_sum_to_100(spark, odd_tables):
    lost = runs.lost_reasons(spark, odd_tables).collect()
    assert abs(sum(r.share_pct for r in lost) - 100.0) < 0.01 * len(lost) + 1e-9
    quality = runs.quality_distribution(spark, odd_tables).collect()
    assert abs(sum(r.share_pct for r in quality) - 100.0) < 1e-9
    assert sum(r.revenue_share_pct for r in runs.manager_scorecard(spark, odd_tables).collect()
               if r.row_kind == "detail") <= 100.0 + 1e-9


def test_reports_do_not_depend_on_partitioning(spark, odd_tables):
    deals = runs._enriched(spark, odd_tables)
    spend = runs._spend(spark, odd_tables)
    a = reports.romi_by_source(deals, spend).collect()
    b = reports.romi_by_source(deals.repartition(5, F.rand(1)), spend.repartition(3, F.rand(2))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


_DAY_FIRST = re.compile(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$")
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$")


def _reference(text):
    for pattern, order in ((_DAY_FIRST, (3, 2, 1)), (_ISO, (1, 2, 3))):
        m = pattern.match(text)
        if m:
            try:
                y, mo, d = (int(m.group(i)) for i in order)
                return dt.datetime(y, mo, d, *(int(m.group(i) or 0) for i in (4, 5, 6)))
            except ValueError:
                return None
    return None


_digits = st.integers(min_value=0, max_value=99).map(str)
_texts = st.one_of(
    st.builds(lambda d, m, y, h, mi: f"{d}.{m}.{y} {h}:{mi:02d}", _digits, _digits,
              st.integers(1990, 2030), st.integers(0, 25), st.integers(0, 61)),
    st.builds(lambda y, m, d: f"{y}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 14),
              st.integers(0, 33)),
    st.text(alphabet="0123456789.-: ", max_size=20),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_texts, min_size=1, max_size=40))
def test_date_parsing_matches_a_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_day_first(F.col("s"))).collect()]
    assert got == [_reference(t) for t in texts]
