"""Column expressions (``Column -> Column``) used by the cleaning and report jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from leadledger.functions.dates import iso_only, parse_day_first, seconds_between
from leadledger.functions.labels import (
    city_label,
    contains_any,
    is_paid,
    is_lost,
    level_label,
    owner_label,
    strip_text,
)
from leadledger.functions.numbers import (
    integer_text,
    money_or_zero,
    normalize_flag,
    parse_money_text,
    pct,
    round_half_even,
    whole_number_or_zero,
)

__all__ = [
    "city_label",
    "contains_any",
    "integer_text",
    "is_lost",
    "is_paid",
    "iso_only",
    "level_label",
    "money_or_zero",
    "normalize_flag",
    "owner_label",
    "parse_day_first",
    "parse_money_text",
    "pct",
    "round_half_even",
    "seconds_between",
    "strip_text",
    "whole_number_or_zero",
]
