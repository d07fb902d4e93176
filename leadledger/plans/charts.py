"""The rankings behind the analysis charts (top-k views of the reports).

A top-k is ``orderBy(...).limit(k)``: Spark keeps the k best rows per task
and merges them, so only k rows per task ever move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.operators.aggregates import conversion_by, money_sum
from leadledger.operators.ordering import number_rows, number_small, top_k
from leadledger.functions import pct
from leadledger.plans.reports import (
    city_conversion,
    level_value_score,
    romi_by_source,
    source_money,
    top_known_cities,
)


def level_conversion(deals: DataFrame) -> DataFrame:
    """Conversion of the recognised levels in value-score order."""
    scored = level_value_score(deals).where(
        (F.col("row_kind") == "detail") & (F.col("level") != "Undefined")
    )
    return number_small(scored, [F.col("position")], "new_position").select(
        F.col("new_position").alias("position"), "level", "conversion_pct"
    )


def top_products_by_revenue(deals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products (text as stored) with most revenue over all deals.

    Empty when the revenue of those ``k`` sums to 0 or less.
    """
    grouped = deals.groupBy("product").agg(money_sum("initial_amount_paid").alias("revenue"))
    best = top_k(grouped, [F.col("revenue").desc(), F.col("product").asc_nulls_last()], k)
    top_sum = best.agg(F.sum("revenue")).scalar()
    return best.where(top_sum > 0).select("position", "product", "revenue")


def top_sources_by_romi(deals: DataFrame, spend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the best defined ROMI, and whether each pays back."""
    detail = romi_by_source(deals, spend).where(
        (F.col("row_kind") == "detail") & F.col("romi_pct").isNotNull()
    )
    best = top_k(detail.drop("position"), [F.col("romi_pct").desc(), F.col("source").asc_nulls_last()], k)
    return best.select("position", "source", "romi_pct", (F.col("romi_pct") > 0).alias("positive"))


def top_cities(deals: DataFrame, k: int = 10) -> DataFrame:
    """Deals and revenue of the ``k`` known cities with most revenue."""
    best = top_known_cities(city_conversion(deals), k)
    return best.select(F.col("rank").alias("position"), "city", "deals", "revenue")


def top_managers_by_conversion(deals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deal owners with the highest paid-per-deal conversion.

    The benchmark is the unweighted mean of the rounded conversions of all
    owners, not only the ``k`` shown.
    """
    owners = conversion_by(
        deals.where(F.col("deal_owner_name").isNotNull()), [F.col("deal_owner_name").alias("owner")]
    )
    benchmark = owners.agg(F.avg("conversion_pct")).scalar()
    best = top_k(owners, [F.col("conversion_pct").desc_nulls_last(), F.col("owner").asc_nulls_last()], k)
    return best.select(
        "position", "owner", "deals", "paid", "conversion_pct", benchmark.alias("benchmark_pct")
    )


def quality_distribution(deals: DataFrame) -> DataFrame:
    """Deals and share per known lead quality grade."""
    graded = deals.where(F.col("quality").isNotNull())
    grouped = graded.groupBy("quality").agg(F.count(F.lit(1)).alias("deals")).withColumn(
        "_graded", graded.agg(F.count(F.lit(1))).scalar()
    )
    shared = grouped.withColumn("share_pct", pct(F.col("deals"), F.col("_graded")))
    return number_rows(shared, [F.col("deals").desc(), F.col("quality").asc()]).select(
        "position", "quality", "deals", "share_pct"
    )


def cac_by_source(deals: DataFrame, spend: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sources with the highest spend per paying deal row (CAC > 0 only)."""
    money = source_money(deals, spend)
    cac = F.when(
        F.col("customers") > 0, F.col("spend").cast("double") / F.col("customers").cast("double")
    ).otherwise(F.lit(0.0))
    priced = money.select("source", "customers", "spend", cac.alias("cac")).where(F.col("cac") > 0)
    best = top_k(priced, [F.col("cac").desc(), F.col("source").asc_nulls_last()], k)
    return best.select("position", "source", "customers", "spend", "cac")


def paid_vs_total_by_source(deals: DataFrame, k: int = 10) -> DataFrame:
    """All deals against paid deals for the ``k`` largest known sources."""
    grouped = conversion_by(deals.where(F.col("source").isNotNull()), ["source"])
    best = top_k(grouped, [F.col("deals").desc(), F.col("source").asc_nulls_last()], k)
    return best.select("position", "source", "deals", "paid")
