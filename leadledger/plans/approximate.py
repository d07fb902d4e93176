"""Approximate variants for very large tables.

``percentile_approx`` (a mergeable quantile summary) replaces the exact
percentile's value->count map, and HyperLogLog++ (``approx_count_distinct``)
replaces the exact distinct count's shuffle by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions import pct
from leadledger.plans.reports import duration_segments
from leadledger.plans.reports import trim_call_outliers
from leadledger.schemas import CALL_QUANTILE, MIN_CALL_SECONDS

# Quantile summary accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct counts.
RSD = 0.01


def approx_call_duration_segments(calls: DataFrame, floor: int = MIN_CALL_SECONDS,
                                  q: float = CALL_QUANTILE) -> DataFrame:
    """Call segments with an approximate 99th percentile; counts follow it exactly."""
    cut = calls.agg(F.percentile_approx("duration_seconds", q, ACCURACY)).scalar()
    return duration_segments(calls, cut, floor)


def approx_kpi_counts(deals: DataFrame) -> DataFrame:
    """Leads, buyers (approximate distinct ids) and conversion from those counts."""
    counts = deals.agg(
        F.approx_count_distinct("deal_id", RSD).alias("leads"),
        F.approx_count_distinct(F.when(F.col("is_paid"), F.col("deal_id")), RSD).alias("buyers"),
    )
    return counts.select(
        F.col("leads").cast("bigint"), F.col("buyers").cast("bigint"),
        pct(F.col("buyers"), F.col("leads"), 0.0).alias("conversion_pct"),
    )


def _approx_medians(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    one = df.agg(*[
        F.percentile_approx(F.col(c).cast("double"), 0.5, ACCURACY).alias(c) for c in columns
    ])
    names = ("table_name", "column_name", "approx_median")
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias(names[0]), F.lit(c).alias(names[1]),
                 F.col(c).cast("double").alias(names[2]))
        for c in columns
    ])))


def approx_median_profile(deals: DataFrame, calls: DataFrame, spend: DataFrame) -> DataFrame:
    """Approximate medians of the columns profiled by the numeric profile."""
    return (
        _approx_medians(deals, "deals", ["initial_amount_paid", "offer_total_amount"])
        .unionByName(_approx_medians(trim_call_outliers(calls), "calls", ["duration_seconds"]))
        .unionByName(_approx_medians(spend, "spend", ["impressions", "clicks", "spend"]))
    )
