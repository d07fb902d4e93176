"""Label clean-up and business flags on text columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.schemas import (
    CITY_PLACEHOLDERS,
    CITY_UNKNOWN,
    LEVEL_MAP,
    LEVEL_UNDEFINED,
    LOST_STAGE_MARKERS,
    OWNER_PLACEHOLDERS,
    OWNER_UNDEFINED,
    PAID_STAGE_MARKERS,
    STRIP_CHARS,
)


def strip_text(text: Column) -> Column:
    """Remove Unicode white space (tabs, no-break spaces too) at both ends."""
    return F.btrim(text, F.lit(STRIP_CHARS))


def contains_any(text: Column, markers: Iterable[str]) -> Column:
    """True when the text contains any marker, ignoring case in any script.

    Null text gives false.
    """
    lowered = F.lower(text)
    cond = F.lit(False)
    for marker in markers:
        cond = cond | lowered.contains(marker.lower())
    return F.coalesce(cond, F.lit(False))


def is_paid(stage: Column, amount: Column, markers: Iterable[str] = PAID_STAGE_MARKERS) -> Column:
    """Paid when the stage names a payment or a first payment above 0; never null.

    It is a substring test, so ``Unpaid`` counts as paid and ``Payment Done``
    only with an amount.
    """
    return contains_any(stage, markers) | F.coalesce(amount > 0, F.lit(False))


def is_lost(reason: Column, stage: Column, markers: Iterable[str] = LOST_STAGE_MARKERS) -> Column:
    """Lost when there is a reason, or the stage names a loss."""
    return reason.isNotNull() | contains_any(stage, markers)


def level_label(level: Column) -> Column:
    """German level -> A1..C2; Cyrillic look-alikes accepted; else 'Undefined'."""
    mapping = F.create_map(*[F.lit(x) for kv in LEVEL_MAP.items() for x in kv])
    key = F.upper(strip_text(level))
    return F.coalesce(F.try_element_at(mapping, key), F.lit(LEVEL_UNDEFINED))


def city_label(city: Column) -> Column:
    """Stripped city; dash and 'none' placeholders (and null) become 'Unknown'."""
    stripped = strip_text(city)
    return F.when(stripped.isNull() | stripped.isin(*CITY_PLACEHOLDERS), F.lit(CITY_UNKNOWN)) \
        .otherwise(stripped)


def owner_label(owner: Column) -> Column:
    """Owner name for display; placeholder texts become 'Undefined'."""
    return F.when(owner.isin(*OWNER_PLACEHOLDERS), F.lit(OWNER_UNDEFINED)).otherwise(owner)
