"""Does answering a lead within an hour pay? Buckets and a chi-square test.

``sla`` holds the time to the first response as ``H:MM:SS`` (hours may pass
24). Everything is one scan with conditional counts; only the final p-value
uses Python (``math.erfc`` on the one result row, through a pandas UDF).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.functions import pct
from leadledger.operators.aggregates import money_sum

SLA_PATTERN = r"^(\d+):([0-5]\d):([0-5]\d)\z"
WITHIN_SECONDS = 60 * 60


def response_seconds(sla: Column) -> Column:
    """Seconds to first response from ``H:MM:SS``; null for other text."""
    h = F.regexp_extract(sla, SLA_PATTERN, 1).try_cast("bigint")
    m = F.regexp_extract(sla, SLA_PATTERN, 2).try_cast("bigint")
    s = F.regexp_extract(sla, SLA_PATTERN, 3).try_cast("bigint")
    return F.when(sla.rlike(SLA_PATTERN), h * 3600 + m * 60 + s)


def response_bucket(sla: Column) -> Column:
    secs = response_seconds(sla)
    return (
        F.when(secs.isNull(), F.lit("unknown"))
        .when(secs <= WITHIN_SECONDS, F.lit("within_60"))
        .otherwise(F.lit("over_60"))
    )


def conversion_by_response_time(deals: DataFrame) -> DataFrame:
    """Deals, paid deals, revenue and conversion for within/over an hour/unknown.

    All three buckets appear, with zeros when empty.
    """
    b = response_bucket(F.col("sla"))
    aggs = []
    for name in ("within_60", "over_60", "unknown"):
        inside = b == name
        aggs += [
            F.count(F.when(inside, F.col("deal_id"))).alias(f"{name}__deals"),
            F.count_if(inside & F.col("is_paid")).alias(f"{name}__paid"),
            money_sum(F.when(inside, F.col("initial_amount_paid"))).alias(f"{name}__revenue"),
        ]
    one = deals.agg(*aggs)
    names = ("bucket", "deals", "paid", "revenue")
    rows = one.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias(names[0]), F.col(f"{n}__deals").alias(names[1]),
                 F.col(f"{n}__paid").alias(names[2]), F.col(f"{n}__revenue").alias(names[3]))
        for n in ("within_60", "over_60", "unknown")
    ])))
    return rows.select(
        "bucket", "deals", "paid", "revenue", pct(F.col("paid"), F.col("deals")).alias("conversion_pct")
    )


def contact_response_sla(deals: DataFrame) -> DataFrame:
    """Share of deals answered within an hour, per month of creation and deal owner.

    Null months and owners are groups of their own. A deal with unknown response time counts
    as not answered in time.
    """
    b = response_bucket(F.col("sla"))
    counts = deals.groupBy(
        F.trunc(F.to_date("created_time"), "month").alias("month_start"),
        F.col("deal_owner_name").alias("owner"),
    ).agg(F.count(F.lit(1)).alias("deals"),
          *[F.count_if(b == name).alias(name) for name in ("within_60", "over_60", "unknown")])
    return counts.select("*", pct(F.col("within_60"), F.col("deals")).alias("within_pct"))


def _upper_tail(x: pd.Series) -> pd.Series:
    """P(X > x) for a chi-square variable with one degree of freedom."""
    return x.map(lambda v: None if v is None or pd.isna(v) else math.erfc(math.sqrt(v / 2.0)))


def chi2_upper_tail(x: Column) -> Column:
    """Upper-tail probability of a one-degree-of-freedom chi-square statistic."""
    return F.pandas_udf(_upper_tail, "double")(x)


def response_time_chi_square(deals: DataFrame) -> DataFrame:
    """Pearson chi-square (no continuity correction) of bucket x payment, 2x2."""
    b = response_bucket(F.col("sla"))
    paid = F.col("is_paid")
    cells = deals.agg(
        F.count_if((b == "within_60") & paid).alias("within_paid"),
        F.count_if((b == "within_60") & ~paid).alias("within_unpaid"),
        F.count_if((b == "over_60") & paid).alias("over_paid"),
        F.count_if((b == "over_60") & ~paid).alias("over_unpaid"),
    )
    a, bb, c, d = (F.col(n).cast("double") for n in
                   ("within_paid", "within_unpaid", "over_paid", "over_unpaid"))
    n = a + bb + c + d
    rows = (a + bb, c + d)
    cols = (a + c, bb + d)
    observed = ((a, 0, 0), (bb, 0, 1), (c, 1, 0), (d, 1, 1))
    expected = [rows[i] * cols[j] / n for _, i, j in observed]
    any_zero = F.lit(False)
    for e in expected:
        any_zero = any_zero | (F.coalesce(e, F.lit(0.0)) == 0)
    stat = sum(((o - e) * (o - e) / e for (o, _, _), e in zip(observed, expected)), F.lit(0.0))
    chi = F.when(~any_zero, stat)
    with_stat = cells.select("*", chi.alias("chi_square"))
    return with_stat.select(
        "within_paid", "within_unpaid", "over_paid", "over_unpaid", "chi_square",
        F.when(F.col("chi_square").isNotNull(), chi2_upper_tail(F.col("chi_square")))
        .alias("p_value"),
    )
