"""Unit economics and growth levers on top of the headline figures.

* :func:`ltv_to_cac` relates what a paying customer is worth to what one
  costs to acquire, on two value bases: the first payments actually
  received, and the contracted course price.
* :func:`growth_hypotheses` lays out the revenue metric tree
  (leads x conversion x average first payment) and sizes three improvements
  that need no extra marketing budget: answering leads within an hour,
  lifting the weaker managers to the school's average conversion, and
  reworking a share of the lost deals.

Each is a handful of global aggregates over the cleaned tables, combined as
scalar subqueries into a few result rows. The hypotheses read the deals once: counts per
deal and owner are stored, and everything else adds these up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import is_lost, pct
from leadledger.operators.aggregates import distinct_deals, money_sum, per_deal_id, rounded_conversion
from leadledger.plans.reports import deal_sums
from leadledger.plans.response_time import response_bucket
from leadledger.schemas import MONEY
from leadledger.session import stored_once

# Share of lost deals assumed won back by reworking them.
LOST_RECOVERY_SHARE = 0.05


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def ltv_to_cac(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """LTV, CAC and their ratio, per value basis (first payments, offer total)."""
    paid = deals.where(F.col("is_paid"))
    one = paid.agg(
        F.count_distinct("deal_id").alias("buyers"),
        money_sum("initial_amount_paid").alias("revenue"),
        F.avg(F.col("offer_total_amount").cast("double")).alias("mean_offer"),
    ).withColumn("_spend", spend.agg(money_sum("spend")).scalar())
    cac = _ratio(F.col("_spend"), F.col("buyers"))
    names = ("ltv_basis", "buyers", "ltv", "cac", "ltv_to_cac")
    first = _ratio(F.col("revenue"), F.col("buyers"))
    offer = F.col("mean_offer")

    def row(basis: str, ltv: Column) -> Column:
        return F.struct(F.lit(basis).alias(names[0]), F.col("buyers").alias(names[1]),
                        ltv.alias(names[2]), cac.alias(names[3]), _ratio(ltv, cac).alias(names[4]))

    return one.select(F.inline(F.array(row("first_payment", first), row("offer_total", offer))))


def _counts_per_deal(deals: DataFrame) -> tuple[DataFrame, list[str]]:
    """One stored row per deal id and owner, and the names of its sums."""
    bucket, named = response_bucket(F.col("sla")), F.col("deal_id").isNotNull()
    within, over = bucket == "within_60", bucket == "over_60"
    counted = {
        "deals": named,
        "within_deals": within & named, "within_paid": within & F.col("is_paid"),
        "over_deals": over & named, "over_paid": over & F.col("is_paid"),
        "lost": is_lost(F.col("lost_reason"), F.col("stage")),
    }
    rows = per_deal_id(deals, [F.col("deal_owner_name").alias("owner")],
                       [*deal_sums(), *[F.count_if(rule).alias(name) for name, rule in counted.items()]])
    return stored_once(rows), ["revenue", "paid_sum", "paid_rows", *counted]


def growth_hypotheses(contacts: DataFrame, deals: DataFrame, spend: DataFrame,
                      lost_recovery_share: float = LOST_RECOVERY_SHARE) -> DataFrame:
    """The revenue metric tree and three budget-free hypotheses with their potential.

    Rows: ``metric`` rows (value) and ``hypothesis`` rows (extra paid deals and
    extra revenue at the current average first payment).
    """
    counts, names = _counts_per_deal(deals)
    sums = [F.sum(name).alias(name) for name in names]
    owners = counts.where("owner is not null").groupBy("owner").agg(*sums).select(
        "deals", rounded_conversion("paid_rows", "deals").alias("conversion_pct"))
    benchmark = owners.agg(F.avg("conversion_pct")).scalar()
    owner_gap = owners.agg(
        F.sum(F.when(F.col("conversion_pct") < benchmark,
                     F.col("deals") * (benchmark - F.col("conversion_pct")) / 100.0)).alias("gap")
    ).scalar()
    leads, buyers = distinct_deals()
    one = per_deal_id(counts, measures=sums).agg(leads.alias("leads"), buyers.alias("buyers"), *sums).select(
        "*",
        _ratio(F.col("paid_sum"), F.col("paid_rows")).alias("arpu"),
        contacts.agg(F.count(F.lit(1))).scalar().alias("_contacts"),
        spend.agg(money_sum("spend")).scalar().alias("_spend"),
        owner_gap.alias("_owner_gap"),
    )
    n_contacts = F.col("_contacts")
    total_spend = F.col("_spend")
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    arpu = F.coalesce(F.col("arpu"), F.lit(0.0))
    conversion = pct(F.col("buyers"), F.col("leads"), 0.0)
    cr_within = _ratio(F.col("within_paid"), F.col("within_deals"))
    cr_over = _ratio(F.col("over_paid"), F.col("over_deals"))
    h1 = F.col("over_deals") * F.greatest(cr_within - cr_over, F.lit(0.0))
    h2 = F.coalesce(F.col("_owner_gap").cast("double"), F.lit(0.0))
    h3 = F.col("lost") * F.lit(lost_recovery_share) * conversion / 100.0
    names = ("row_kind", "name", "value", "extra_paid", "extra_revenue", "assumption")
    none = F.lit(None).cast("double")

    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit("metric").alias(names[0]), F.lit(name).alias(names[1]),
                        value.cast("double").alias(names[2]), none.alias(names[3]),
                        none.alias(names[4]), F.lit(None).cast("string").alias(names[5]))

    def hypothesis(name: str, extra: Column, assumption: str) -> Column:
        extra = F.coalesce(extra.cast("double"), F.lit(0.0))
        return F.struct(F.lit("hypothesis").alias(names[0]), F.lit(name).alias(names[1]),
                        none.alias(names[2]), extra.alias(names[3]), (extra * arpu).alias(names[4]),
                        F.lit(assumption).alias(names[5]))

    rows = one.select(F.inline(F.array(
        metric("contacts", n_contacts),
        metric("leads", F.col("leads")),
        metric("contact_to_lead_pct", pct(F.col("leads"), n_contacts)),
        metric("conversion_pct", conversion),
        metric("buyers", F.col("buyers")),
        metric("arpu", arpu),
        metric("revenue", revenue),
        metric("spend", total_spend),
        metric("romi_pct", pct(revenue - total_spend, total_spend, 0.0)),
        metric("cac", _ratio(total_spend, F.col("buyers"))),
        hypothesis("answer_within_60", h1,
                   "deals answered after 60 minutes convert at the within-60 rate"),
        hypothesis("owners_to_benchmark", h2,
                   "owners below the mean owner conversion reach it on their deals"),
        hypothesis("rework_lost_deals", h3,
                   f"{lost_recovery_share:.0%} of lost deals are reworked at the overall conversion"),
    )))
    return rows
