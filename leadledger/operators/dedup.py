"""Duplicate removal that keeps the first row in file order.

Two rows are duplicates when they are equal (nulls equal) in every column
except the technical ids and the order column. Of each group only the row
with the smallest order value survives, with its own ids. This one hash
aggregation also removes exact copies, so a cleaner shuffles once.

At scale: the aggregation groups by all value columns and keeps the winner
with ``min_by`` (a sort-based aggregate with a map-side partial step), so
copies that sit in the same input split collapse before the shuffle. Even a
duplicate group holding a large share of all rows reaches the reducer as
one partial row per task, never as one huge sorted group. A window with
``row_number`` would shuffle and sort every copy instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_columns(df: DataFrame, ignore: Sequence[str], order_col: str) -> list[str]:
    """Columns that decide whether two rows are duplicates."""
    skip = set(ignore) | {order_col}
    return [c for c in df.columns if c not in skip]


def keep_first(df: DataFrame, ignore: Sequence[str], order_col: str = "row_seq",
               keep_group: Column | None = None) -> DataFrame:
    """One row per group of rows equal outside ``ignore``; smallest ``order_col`` wins.

    ``keep_group`` is an optional condition on value columns only (so it is
    the same for every row of a group); groups failing it are dropped. It is
    applied after the aggregation, as an aggregate of the group, which keeps
    the optimiser from evaluating the typed columns a second time below it.
    """
    keys = value_columns(df, ignore, order_col)
    carried = [order_col] + [c for c in ignore if c in df.columns]
    aggs = [F.min_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col)).alias("_first")]
    if keep_group is not None:
        aggs.append(F.max(F.when(keep_group, F.lit(1)).otherwise(F.lit(0))).alias("_keep"))
    grouped = df.groupBy(*keys).agg(*aggs)
    if keep_group is not None:
        grouped = grouped.where(F.col("_keep") == 1)
    return grouped.select(
        *[F.col(f"_first.{c}").alias(c) if c in carried else F.col(c) for c in df.columns]
    )


def duplicate_groups(
    df: DataFrame,
    ignore: Sequence[str],
    id_col: str,
    order_col: str = "row_seq",
    distinct_of: Column | None = None,
    keep_group: Column | None = None,
) -> DataFrame:
    """Groups with two or more rows: survivor, group size and rows removed.

    ``distinct_of`` is counted distinct within each group (non-null values);
    ``keep_group`` drops groups as in :func:`keep_first`.
    """
    keys = value_columns(df, ignore, order_col)
    first = F.min_by(F.struct(F.col(order_col), F.col(id_col)), F.col(order_col)).alias("_first")
    aggs = [
        first,
        F.count(F.lit(1)).alias("group_rows"),
        F.count_distinct(distinct_of if distinct_of is not None else F.col(id_col)).alias(
            "distinct_values"
        ),
    ]
    if keep_group is not None:
        aggs.append(F.max(F.when(keep_group, F.lit(1)).otherwise(F.lit(0))).alias("_keep"))
    grouped = df.groupBy(*keys).agg(*aggs)
    if keep_group is not None:
        grouped = grouped.where(F.col("_keep") == 1)
    return grouped.where(F.col("group_rows") >= 2).select(
        F.col(f"_first.{order_col}").alias("survivor_row_seq"),
        F.col(f"_first.{id_col}").alias(f"survivor_{id_col}"),
        "group_rows",
        "distinct_values",
        (F.col("group_rows") - 1).alias("removed_rows"),
    )
