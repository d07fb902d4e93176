"""Exact medians, modes and quantiles from distributed value counts."""

from __future__ import annotations

import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from leadledger import runs
from leadledger.operators.statistics import RankedValues, describe, value_counts
from leadledger.plans import reports
from test_plans import _plan


def test_statistics_equal_those_of_plain_lists(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, draw.randint(-50, 50), draw.random() * 1e6]), float(draw.randint(0, 4)), None)
            for _ in range(4001)] + [(None, 2.0, None)]
    table = spark.createDataFrame([(a if a is None else float(a), b, c) for a, b, c in rows], "a double, b double, c double")
    values = RankedValues(value_counts(table.repartition(7), {c: F.col(c) for c in "abc"}))
    found = {r.name: r for r in describe(values, {"b": (1, 3)}).collect()}
    plain = {"a": [a for a, _, _ in rows if a is not None], "b": [b for _, b, _ in rows if 1 <= b <= 3]}
    assert set(found) == {"a", "b"}
    for name, numbers in plain.items():
        most = max(map(numbers.count, set(numbers)))
        assert found[name].median == statistics.median(numbers)
        assert found[name].mode == min(n for n in set(numbers) if numbers.count(n) == most)
        assert np.isclose(found[name].mean, np.mean(numbers)) and np.isclose(found[name].stddev, np.std(numbers, ddof=1))
        assert found[name].value_range == max(numbers) - min(numbers)
    for q in (0, 0.31, 0.5, 0.99, 1):
        assert np.isclose(values.quantile("a", q), np.quantile(plain["a"], q))
    assert values.quantile("c", 0.5) is None and values.size("c") == 0


def test_columns_without_values_have_null_statistics(spark):
    table = spark.createDataFrame([(None, 7.0)], "a double, b double")
    rows = {r.column_name: tuple(r)[2:] for r in reports.column_stats(table, "t", ["a", "b"]).collect()}
    assert rows == {"a": (None,) * 5, "b": (7.0, 7.0, 7.0, 0.0, None)}
    calls = spark.createDataFrame([], "duration_seconds long")
    assert reports.trim_call_outliers(calls).count() == 0


def test_distinct_deals_are_counted_without_multiplying_rows(spark, small_tables):
    for query in (runs.kpi_dashboard, runs.sales_funnel, runs.sales_funnel_by_owner):
        assert "Expand" not in _plan(query(spark, small_tables))
