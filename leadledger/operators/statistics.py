"""Exact statistics of number columns from their value counts.

Each column is first reduced to its distinct values and how often each occurs, which the map-side
partial aggregation does mostly before the shuffle. Medians and other quantiles are then looked up by
rank: the counts are sorted once across tasks, the totals of each part tell in which one a rank
lies, and only there a running total is taken. So no task ever holds all values of a column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.session import stored_once


def value_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``name``, ``value`` (double) and ``times`` for each non-null value of the named ``columns``."""
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), column.cast("double").alias("value"))
                      for name, column in columns.items()])
    return (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("name", "value").agg(F.count(F.lit(1)).alias("times")))


class RankedValues:
    """Value counts in order, stored once, with access to the value at any rank."""

    def __init__(self, counts: DataFrame):
        """``counts`` is what :func:`value_counts` returns, or a union of such tables."""
        self.rows = stored_once(counts.orderBy("name", "value").withColumn("part", F.spark_partition_id()))
        self._parts: defaultdict[str, list[tuple[int, int]]] = defaultdict(list)
        # One number for each part and column.
        totals = self.rows.groupBy("name", "part").agg(F.sum("times").alias("times")).orderBy("part")
        for name, part, times in totals.collect():
            self._parts[name].append((part, times))

    def size(self, name: str) -> int:
        """Number of non-null values."""
        return sum(times for _, times in self._parts[name])

    def at(self, ranks: Iterable[tuple[str, int]]) -> dict[tuple[str, int], float]:
        """The values at the given (name, rank) pairs; ranks count from 0 in ascending order."""
        wanted = []
        for name, rank in set(ranks):
            before = 0
            for part, times in self._parts[name]:
                if before <= rank < before + times:
                    wanted.append((name, rank, part, rank - before))
                before += times
        if not wanted:
            return {}
        line = Window.partitionBy("name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        here = [(F.col("name") == name) & (F.col("part") == part) for name, part in {(w[0], w[2]) for w in wanted}]
        near = here[0]
        for other in here[1:]:
            near = near | other
        upto = self.rows.where(near).withColumn("upto", F.sum("times").over(line))
        hits = F.filter(F.array(*[F.struct(
            F.lit(name).alias("of"), F.lit(rank).alias("rank"), F.lit(part).alias("in"), F.lit(place).alias("place"))
            for name, rank, part, place in wanted]), lambda w: (
                (w["of"] == F.col("name")) & (w["in"] == F.col("part")) & (w["place"] < F.col("upto"))
                & (w["place"] >= F.col("upto") - F.col("times"))))
        found = upto.select("name", "value", F.explode(hits).alias("hit")).select("name", "hit.rank", "value")
        return {(name, rank): value for name, rank, value in found.collect()}

    def quantile(self, name: str, q: float) -> float | None:
        """The ``q`` quantile, interpolated between the two closest ranks; None without values."""
        size = self.size(name)
        if not size:
            return None
        position = (size - 1) * q
        low, high = math.floor(position), math.ceil(position)
        values = self.at([(name, low), (name, high)])
        if values[name, low] == values[name, high]:
            return values[name, low]
        return (high - position) * values[name, low] + (position - low) * values[name, high]


def describe(values: RankedValues, within: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """``name``, mean, median, mode (smallest on a tie), range and sample standard deviation.

    ``within`` limits columns to values from a lower to an upper bound, both included. Columns without
    values have no row; the deviation of a single value is null.
    """
    rows, skipped = values.rows, {}
    for name, (low, high) in (within or {}).items():
        rows = rows.where((F.col("name") != name) | F.col("value").between(low, high))
        skipped[name] = values.rows.where((F.col("name") == name) & (F.col("value") < low)).agg(
            F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    # One row per column.
    sums = {name: (size, mean) for name, size, mean in rows.groupBy("name").agg(
        F.sum("times"), F.sum(F.col("value") * F.col("times")) / F.sum("times")).collect()}
    middle = {name: [skipped.get(name, 0) + (size - 1) // 2, skipped.get(name, 0) + size // 2]
              for name, (size, _) in sums.items()}
    found = values.at((name, rank) for name, ranks in middle.items() for rank in ranks)

    def known(numbers: Mapping[str, float]) -> Column:
        value = F.lit(None).cast("double")
        for name, number in numbers.items():
            value = F.when(F.col("name") == name, F.lit(float(number))).otherwise(value)
        return value

    mean = known({name: mean for name, (_, mean) in sums.items()})
    median = known({name: (found[name, low] + found[name, high]) / 2 for name, (low, high) in middle.items()})
    spread = F.sum(F.pow(F.col("value") - mean, 2) * F.col("times"))
    size = F.sum("times")
    return rows.groupBy("name").agg(
        F.max_by("value", F.struct("times", -F.col("value"))).alias("mode"),
        (F.max("value") - F.min("value")).alias("value_range"),
        F.when(size > 1, F.sqrt(spread / (size - 1))).alias("stddev"),
    ).select("name", mean.alias("mean"), median.alias("median"), "mode", "value_range", "stddev")
