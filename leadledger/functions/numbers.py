"""Number text of the CRM exports -> typed numbers, and ratio helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.schemas import FLAG_FALSE, FLAG_TRUE

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def money_or_zero(text: Column) -> Column:
    """Text read as a decimal with '.' separator; null or other text gives 0.

    ``€ 1.200,00``, ``12,08``, ``-`` and ``n/a`` all become 0, as the
    cleaning of the exports does; see :func:`parse_money_text` for the
    lenient reading used by the audits.
    """
    return F.coalesce(text.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def whole_number_or_zero(text: Column) -> Column:
    """Text read as a decimal number, truncated toward zero; junk gives 0."""
    # A decimal is rounded to its scale when read, so digits beyond the scale go first.
    cut = F.regexp_replace(text, r"(\.\d{18})\d+", "$1")
    return F.coalesce(cut.try_cast("decimal(38,18)").try_cast("bigint"), F.lit(0).cast("bigint"))


def integer_text(text: Column) -> Column:
    """Integer text (optional sign, digits only) as ``int``, else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def normalize_flag(text: Column) -> Column:
    """Spreadsheet flag text -> 0/1/int; other text and null give null."""
    return (
        F.when(text.isin(*FLAG_FALSE), F.lit(0))
        .when(text.isin(*FLAG_TRUE), F.lit(1))
        .otherwise(integer_text(text))
    )


def parse_money_text(text: Column) -> Column:
    """Lenient money reading: keep digits, '.' and ','; ',' becomes '.'.

    The sign and currency are lost; ``3.500,00`` becomes null (two points),
    ``600,00 €`` becomes 600.00. Empty or unreadable text gives null.
    """
    kept = F.regexp_replace(F.regexp_replace(text, r"[^0-9.,]", ""), ",", ".")
    return F.when(kept != "", kept.try_cast("decimal(18,2)"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half-to-even on its scaled value, as pandas/numpy do."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct(num: Column, den: Column, on_zero: Column | float | None = None) -> Column:
    """``100 * num / den`` as a double; ``on_zero`` when ``den`` is 0 or null."""
    # Multiplied first: whole numbers then keep exact halves for rounding.
    ratio = F.lit(100.0) * num.cast("double") / den.cast("double")
    fallback = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(den.isNotNull() & (den != 0), ratio).otherwise(fallback)
