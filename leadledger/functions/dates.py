"""Date and time text of the CRM exports -> ``timestamp_ntz``.

The exports write day-first dates (``d.M.yyyy``, optionally `` H:mm`` and
``:ss``) and sometimes ISO dates (``yyyy-MM-dd``, optionally `` HH:mm`` and
``:ss``). Each row is tried against both forms; impossible calendar dates
(``31.02.2024``, month 13) and any other text give null.

One regular expression checks the shape; the text is split into its number
fields once and the fields are assembled with ``try_make_timestamp_ntz``.
The split appears only in unconditional positions, so whole-stage code
generation computes it once per row, and the result does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_FIRST = r"\d{1,2}\.\d{1,2}\.\d{4}(?: \d{1,2}:\d{2}(?::[0-5]\d)?)?"
ISO = r"\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}(?::[0-5]\d)?)?"
SHAPE = rf"^(?:{DAY_FIRST}|{ISO})\z"


def _iso_shaped(text: Column) -> Column:
    # ISO text has its first '-' right after the four-digit year; day-first text has none.
    return F.substring(text, 5, 1) == "-"


def parse_day_first(text: Column) -> Column:
    """Day-first date/time text, else ISO text, else null (``timestamp_ntz``)."""
    fields = F.split(text, r"[.: -]")
    iso = _iso_shaped(text)

    def field(index) -> Column:
        idx = index if isinstance(index, Column) else F.lit(index)
        return F.try_element_at(fields, idx).try_cast("int")

    # Null unless the whole text has one of the two shapes.
    gate = F.when(text.rlike(SHAPE), F.lit(0))
    year = field(F.when(iso, 1).otherwise(3)) + gate
    day = field(F.when(iso, 3).otherwise(1))
    return F.try_make_timestamp_ntz(
        year,
        field(2),
        day,
        F.coalesce(field(4), F.lit(0)),
        F.coalesce(field(5), F.lit(0)),
        F.coalesce(field(6), F.lit(0)).cast("decimal(16,6)"),
    )


def iso_only(text: Column) -> Column:
    """True when the text reads as a date through the ISO form only (for audits)."""
    return _iso_shaped(text) & parse_day_first(text).isNotNull()


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` (``timestamp_ntz``) as a double, whatever the session time zone."""
    seconds = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)
    return (end - start).cast(seconds).cast("decimal(18,6)").cast("double")
