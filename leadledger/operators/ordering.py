"""Ordered report rows: positions, top-k and pinned sort keys.

Reports are small aggregates, but some (free-text lost reasons, raw money
texts) grow with the data. :func:`number_rows` therefore numbers rows without
pulling them into one task: a range-partitioned sort that is stored once, and
a running offset over the row counts of its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                kind: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The sorted rows are stored in the shared checkpoint folder together with their
    partition and row index. Sorting again could cut the partitions elsewhere, so both
    the counts and the positions come from these stored rows. One count per partition
    goes to the driver. ``kind`` is the type of the positions.
    """
    checkpoint_dir(df.sparkSession)
    stored = (
        df.orderBy(*order)
        .withColumn("_row_index", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    partition = F.shiftright("_row_index", _ROW_BITS)
    counts = dict(stored.groupBy(partition.alias("part")).count().collect())
    sizes = [counts.get(i, 0) for i in range(max(counts, default=0) + 1)]
    # What stands before each partition, less the partition's own bits of the row index.
    shifts = [before - (i << _ROW_BITS) for i, before in enumerate(accumulate([0, *sizes[:-1]]))]
    position = F.col("_row_index") + F.get(F.lit(shifts), partition.cast("int")) + 1
    return stored.select(position.cast(kind).alias(name), *[F.col(f"`{c}`") for c in df.columns])


def number_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Like :func:`number_rows` for inputs bounded by a small constant (top-k, fixed rows)."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a bounded, one-task result)."""
    return number_small(df.orderBy(*order).limit(k), order, name)


def asc_nulls_last(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def desc_nulls_last(col: str) -> Column:
    return F.col(col).desc_nulls_last()
