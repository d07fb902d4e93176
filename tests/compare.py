"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import decimal
import math


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return float(value)
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, other_rows, label: str = "") -> None:
    left = sorted((tuple(normalize(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(normalize(v) for v in r) for r in other_rows), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"
