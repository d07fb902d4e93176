"""The headline figures, kept current from what each batch changed.

Beside the cleaned deals and spend lines lie sums per bucket of these tables. A batch merges its rows,
reads the buckets that this touched, and replaces their sums; the dashboard adds up one row per
bucket. So the rows read for a batch grow with the batch, not with the tables.

Distinct deal ids can't be added up, as one id may stand in several buckets. They have an index of
their own, bucketed by id, with one row for each id and duplicate group. ``indexed`` holds what the
index knows of each bucket of deals; the difference to the bucket's present rows is what changes.

Every step replaces rows by what they are now. A batch that runs again after a stop, at whatever
step, therefore ends with the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.functions import is_paid
from leadledger.operators.aggregates import distinct_deals, per_deal_id
from leadledger.operators.upsert import (
    BUCKET,
    HASH,
    bucket_of,
    finish_replacements,
    merge_rows,
    read_buckets,
    read_stored,
    replace_rows,
    stored_buckets,
    stored_bytes,
    with_hash,
)
from leadledger.plans.reports import deal_sums, headline_figures
from leadledger.schemas import DEAL_IDS

Touched = Sequence[int] | None  # buckets, or None for all


def _current(spark: SparkSession, path: str, touched: Touched, buckets: int, known: int | None) -> Touched:
    """``touched``, or None if what is kept at ``path`` is missing or belongs to another number of buckets."""
    return touched if stored_bytes(spark, path) and known == buckets else None


def _refresh_sums(spark: SparkSession, source: str, touched: Touched, path: str,
                  summed: Callable[[DataFrame], DataFrame]) -> None:
    """Keep the sums of each bucket of ``source`` at ``path``; ``summed`` makes one row per ``part``."""
    buckets = stored_buckets(spark, source)
    finish_replacements(spark, path)
    kept = read_stored(spark, path)
    first = kept.first() if kept is not None else None
    touched = _current(spark, path, touched, buckets, first and first["parts"])
    if touched == [] or not buckets:
        return
    rows = read_buckets(spark, source, touched).withColumnRenamed(BUCKET, "part")
    sums = summed(rows).withColumn("parts", F.lit(buckets))
    if touched is not None:
        sums = kept.where(~F.col("part").isin(list(touched))).unionByName(sums)
    replace_rows(sums, path)


def _refresh_ids(spark: SparkSession, deals: str, touched: Touched, index: str, indexed: str, sums: str) -> None:
    """Bring the index of deal ids and its sums up to date.

    ``indexed`` is renewed last: until then a run that starts again finds the same changes.
    """
    finish_replacements(spark, index)
    finish_replacements(spark, indexed)
    parts = stored_buckets(spark, deals)
    touched = _current(spark, indexed, touched, parts, stored_buckets(spark, indexed))
    if touched == [] or not parts:
        return
    rows = _with_paid(read_buckets(spark, deals, touched)).where("deal_id is not null").select(
        "deal_id", "is_paid", HASH)
    as_index = lambda df: with_hash(df.withColumnRenamed(HASH, "in_group"), ["deal_id"])
    buckets, changed = stored_buckets(spark, index), None
    if touched is None or not buckets:
        replace_rows(as_index(rows), index)
    else:
        before = read_buckets(spark, indexed, touched).drop(BUCKET)
        sign = lambda df, number: df.withColumn("sign", F.lit(number))
        moved = (as_index(sign(rows, 1).unionByName(sign(before, -1)))
                 .groupBy("deal_id", "is_paid", "in_group", HASH).agg(F.sum("sign").alias("sign"))
                 .where("sign != 0").persist())
        changed = [row[0] for row in moved.select(bucket_of(buckets)).distinct().collect()]
        if changed:
            kept = read_buckets(spark, index, changed).drop(BUCKET).join(
                moved.select("deal_id", "in_group").distinct(), ["deal_id", "in_group"], "left_anti")
            replace_rows(kept.unionByName(moved.where("sign > 0").drop("sign")), index, buckets)
        moved.unpersist()
    _refresh_sums(spark, index, changed, sums, _distinct_ids)
    replace_rows(rows, indexed, parts, whole=touched is None)


def _with_paid(deals: DataFrame) -> DataFrame:
    return deals.withColumn("is_paid", is_paid(F.col("stage"), F.col("initial_amount_paid")))


def _distinct_ids(index: DataFrame) -> DataFrame:
    leads, buyers = distinct_deals()
    return per_deal_id(index, [F.col("part")]).groupBy("part").agg(leads.alias("leads"), buyers.alias("buyers"))


def update_dashboard(spark: SparkSession, folder: str, new_deals: DataFrame, new_spend: DataFrame) -> None:
    """Merge typed deals and spend lines into the tables of ``folder`` and renew its dashboard."""
    path = lambda name: f"{folder.rstrip('/')}/{name}"
    deals_touched = merge_rows(spark, new_deals, path("deals"), DEAL_IDS)
    spend_touched = merge_rows(spark, new_spend, path("spend"), order_col=None)
    _refresh_sums(spark, path("deals"), deals_touched, path("deal_sums"),
                  lambda rows: _with_paid(rows).groupBy("part").agg(*deal_sums()))
    _refresh_ids(spark, path("deals"), deals_touched, path("ids"), path("indexed"), path("id_sums"))
    _refresh_sums(spark, path("spend"), spend_touched, path("spend_sums"),
                  lambda rows: rows.groupBy("part").agg(F.sum("spend").alias("spend")))
    totals = spark.createDataFrame([], "revenue decimal(18,2), paid_sum decimal(18,2), paid_rows long, "
                                       "leads long, buyers long, spend decimal(18,2)")
    for name in ("deal_sums", "id_sums", "spend_sums"):
        sums = read_stored(spark, path(name))
        if sums is not None:
            totals = totals.unionByName(sums.drop("part", "parts"), allowMissingColumns=True)
    replace_rows(headline_figures(totals.agg(*[F.sum(c).alias(c) for c in totals.columns])), path("dashboard"))
