"""Scores of open deals: roles, what they may depend on, and a forecast that beats none."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadledger import runs
from leadledger.plans import customers
from leadledger.plans.deal_scores import score_deals


@pytest.fixture(scope="module")
def deals(spark, odd_tables):
    return runs._enriched(spark, odd_tables).persist()


def _with_outcomes(deals, paid):
    """``deals`` with outcomes made up for the test, two thirds of them decided."""
    decided = F.col("row_seq") % 3 != 0
    return deals.withColumn("is_paid", decided & paid).withColumn(
        "lost_reason", F.when(decided & ~paid, "too expensive")).withColumn("stage", F.lit("Call"))


def test_sources_that_pay_score_higher_and_late_columns_have_no_say(deals):
    made_up = _with_outcomes(deals, F.coalesce(F.col("source") == "Organic", F.lit(False)))
    scored, quality = score_deals(made_up)
    found = {r.row_seq: (r.role, r.score) for r in scored.collect()}
    sources = {r.row_seq: r.source for r in deals.select("row_seq", "source").collect()}
    mean = lambda rows: sum(rows) / len(rows)
    assert (mean([s for i, (_, s) in found.items() if sources[i] == "Organic"])
            > 0.2 + mean([s for i, (_, s) in found.items() if sources[i] != "Organic"]))
    line = quality.first()
    assert line.deals == sum(role == "holdout" for role, _ in found.values())
    assert line.log_loss < line.constant_log_loss
    late = score_deals(made_up.withColumn("payment_type", F.lit("x")).withColumn("offer_total_amount", F.rand(1)))[0]
    assert all(abs(r.score - found[r.row_seq][1]) < 1e-6 for r in late.collect())


def test_without_two_outcomes_all_scores_are_the_paid_share(deals):
    for paid, share in ((F.lit(False), 0.0), (F.lit(True), 1.0)):
        scored, _ = score_deals(_with_outcomes(deals, paid))
        assert {r.score for r in scored.collect()} == {share}
    assert score_deals(deals.limit(0))[0].count() == 0


def test_all_spend_is_allocated_or_left(spark, odd_tables, deals):
    spend = runs._spend(spark, odd_tables)
    with_cost, unshared = customers.allocate_spend(deals, spend)
    total = float(spend.agg(F.sum("spend")).first()[0])
    shared = with_cost.agg(F.sum("acquisition_cost")).first()[0]
    left = unshared.agg(F.sum("spend"), F.count_if(F.col("month").isNull())).first()
    assert abs(shared + float(left[0]) - total) < 0.01 and left[1] > 0
