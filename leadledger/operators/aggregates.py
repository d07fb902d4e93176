"""Grouped measures shared by the deal, call and spend reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import pct, round_half_even
from leadledger.schemas import MONEY
from leadledger.session import stored_once


def money_sum(col: str | Column) -> Column:
    """Sum of a money column; 0 (not null) over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def conversion_measures(
    id_col: str = "deal_id", paid_col: str = "is_paid", amount_col: str = "initial_amount_paid"
) -> list[Column]:
    """deals (non-null ids), paid (paid rows) and revenue (sum of first payments)."""
    return [
        F.count(F.col(id_col)).alias("deals"),
        F.count_if(F.col(paid_col)).alias("paid"),
        money_sum(amount_col).alias("revenue"),
    ]


def per_deal_id(deals: DataFrame, keys: Sequence[Column] = (), measures: Sequence[Column] = ()) -> DataFrame:
    """One row per deal id (null too) and ``keys``, with ``is_paid`` if any of its rows is paid.

    Counting these rows counts distinct deals and distinct paid deals at once, where two distinct counts
    would send every row twice. ``measures`` are carried along.
    """
    return deals.groupBy(*keys, "deal_id").agg(F.bool_or("is_paid").alias("is_paid"), *measures)


def distinct_deals() -> tuple[Column, Column]:
    """Distinct non-null deal ids, and those with a paid row, over :func:`per_deal_id`."""
    return F.count("deal_id"), F.count(F.when(F.col("is_paid"), F.col("deal_id")))


def conversion_by(deals: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Per group: deals, paid, revenue and conversion_pct (2 decimals, half-even).

    Null keys form their own group; a partial aggregate runs before the
    shuffle, so each task sends one row per group it saw.
    """
    grouped = deals.groupBy(*keys).agg(*conversion_measures())
    return grouped.withColumn("conversion_pct", rounded_conversion("paid", "deals"))


def rounded_conversion(paid: str, deals: str) -> Column:
    """100 × paid / deals, rounded half to even to 2 decimals; null at 0 deals."""
    return round_half_even(pct(F.col(paid), F.col(deals)), 2)


def month_calendar(times: DataFrame, ts_col: str) -> DataFrame:
    """Every month (first day, as ``month``) from the earliest to the latest ``ts_col``.

    One global min/max, then one generated row per month; empty when every
    ``ts_col`` is null.
    """
    bounds = times.agg(
        F.min(F.to_date(ts_col)).alias("_lo"), F.max(F.to_date(ts_col)).alias("_hi")
    ).where(F.col("_lo").isNotNull())
    return bounds.select(
        F.explode(
            F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )


def monthly_counts(df: DataFrame, ts_col: str, measures: Sequence[Column]) -> DataFrame:
    """Measures per calendar month of ``ts_col``, empty months as 0.

    Rows with a null ``ts_col`` are ignored. The rows are read once: the calendar comes from
    the stored months.
    """
    dated = df.where(F.col(ts_col).isNotNull())
    per_month = stored_once(dated.groupBy(F.trunc(F.to_date(ts_col), "month").alias("month")).agg(*measures))
    calendar = month_calendar(per_month, "month")
    joined = calendar.join(per_month, "month", "left")
    names = [m for m in per_month.columns if m != "month"]
    return joined.select("month", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names])
