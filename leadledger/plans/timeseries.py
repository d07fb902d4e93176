"""Month-by-month views: activity counts, cohorts, ROMI and deal velocity.

Every monthly series spans the calendar from its first to its last month,
with empty months present (as 0) where the report asks for it. Grouping is by
month, so the shuffled data is one row per month and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadledger.functions import pct, seconds_between
from leadledger.operators.aggregates import (
    conversion_measures,
    money_sum,
    month_calendar,
    monthly_counts,
    rounded_conversion,
)
from leadledger.schemas import MONEY
from leadledger.session import stored_once

# Stored per-month deal counts kept by the streaming counter.
MONTH_COUNTS = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("deals", T.LongType()),
])


def monthly_deal_counts(deals: DataFrame) -> DataFrame:
    """Deals created per calendar month, empty months as 0."""
    counts = monthly_counts(deals, "created_time", [F.count(F.lit(1)).alias("deals")])
    return counts.select(F.last_day("month").alias("month_end"), F.col("deals").cast("bigint"))


def monthly_totals_to_calendar(per_month: DataFrame) -> DataFrame:
    """Stored (month, deals) counts -> one row per calendar month, empty months as 0."""
    calendar = month_calendar(per_month, "month")
    joined = calendar.join(per_month, "month", "left")
    return joined.select(
        F.last_day("month").alias("month_end"),
        F.coalesce(F.col("deals"), F.lit(0)).cast("bigint").alias("deals"),
    )


def monthly_new_contacts(contacts: DataFrame) -> DataFrame:
    """New contacts per calendar month, empty months as 0."""
    counts = monthly_counts(contacts, "created_time", [F.count(F.lit(1)).alias("contacts")])
    return counts.select(F.last_day("month").alias("month_end"), F.col("contacts").cast("bigint"))


def monthly_call_counts(calls: DataFrame) -> DataFrame:
    """Calls and attended calls per calendar month, empty months as 0."""
    counts = monthly_counts(
        calls,
        "call_start_time",
        [
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("call_status") == "Attended").alias("attended"),
        ],
    )
    return counts.select(
        F.last_day("month").alias("month_end"),
        F.col("calls").cast("bigint"),
        F.col("attended").cast("bigint"),
    )


def monthly_conversion_cohort(deals: DataFrame) -> DataFrame:
    """Per creation month: deals, paid deals, conversion and revenue of that cohort."""
    counts = monthly_counts(deals, "created_time", conversion_measures())
    return counts.select(
        F.col("month").alias("month_start"),
        F.col("deals").cast("bigint"),
        F.col("paid").cast("bigint"),
        F.col("revenue").cast(MONEY),
        rounded_conversion("paid", "deals").alias("conversion_pct"),
    )


def monthly_romi(deals: DataFrame, spend: DataFrame) -> DataFrame:
    """Revenue of deals created in a month, spend dated in it, and their ROMI."""
    revenue = deals.where(F.col("created_time").isNotNull()).select(
        F.trunc(F.to_date("created_time"), "month").alias("month"),
        F.col("initial_amount_paid").alias("revenue"),
        F.lit(None).cast(MONEY).alias("spend"),
    )
    cost = spend.where(F.col("spend_date").isNotNull()).select(
        F.trunc(F.to_date("spend_date"), "month").alias("month"),
        F.lit(None).cast(MONEY).alias("revenue"),
        F.col("spend").alias("spend"),
    )
    both = revenue.unionByName(cost)
    per_month = stored_once(both.groupBy("month").agg(
        money_sum("revenue").alias("revenue"), money_sum("spend").alias("spend")
    ))
    calendar = month_calendar(per_month, "month")
    joined = calendar.join(per_month, "month", "left")
    zero = F.lit(0).cast(MONEY)
    rev = F.coalesce("revenue", zero)
    sp = F.coalesce("spend", zero)
    return joined.select(
        F.col("month").alias("month_start"),
        rev.alias("revenue"),
        sp.alias("spend"),
        pct(rev - sp, sp).alias("romi_pct"),
    )


def deal_velocity_by_month(deals: DataFrame) -> DataFrame:
    """Per creation month: closed deals and the mean and median days to close."""
    closed = deals.where(F.col("created_time").isNotNull() & F.col("closing_date").isNotNull())
    days = seconds_between(F.col("created_time"), F.col("closing_date")) / 86400
    per_month = closed.select(
        F.trunc(F.to_date("created_time"), "month").alias("month_start"), days.alias("days")
    ).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("closed_deals"),
        F.avg("days").alias("mean_days"),
        F.median("days").alias("median_days"),
    )
    return per_month.select("month_start", "closed_deals", "mean_days", "median_days")
