"""Cleaners: raw all-text exports -> typed tables without duplicates.

Each cleaner is one projection (typing and defaults), an optional filter and
one keep-first aggregation, so it costs a single shuffle. Typing happens
before deduplication: two rows whose texts differ but read the same
(``1200`` and ``1200.0``) are duplicates. Every cleaner is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions import (
    city_label,
    integer_text,
    is_paid,
    level_label,
    money_or_zero,
    normalize_flag,
    parse_day_first,
    strip_text,
    whole_number_or_zero,
)
from leadledger.operators.dedup import keep_first
from leadledger.schemas import (
    CALL_IDS,
    CALL_STATUS_DEFAULT,
    CALL_TYPE_DEFAULT,
    CITY_DEFAULT,
    CONTACT_IDS,
    DEAL_IDS,
    OWNER_DEFAULT,
    PRODUCT_DEFAULT,
    SPEND_LABEL_DEFAULT,
    STAGE_DEFAULT,
    STRIP_CHARS,
)


def _as_text(df: DataFrame, name: str):
    """The column as text, so typed tables can be cleaned again unchanged."""
    field = df.schema[name]
    col = F.col(name)
    if field.dataType.typeName() in ("timestamp_ntz", "timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def _duration_column(raw: DataFrame) -> str:
    """Raw exports call it ``call_duration_seconds``; cleaned tables ``duration_seconds``."""
    return "duration_seconds" if "duration_seconds" in raw.columns else "call_duration_seconds"


def type_calls(raw: DataFrame) -> DataFrame:
    """Typed calls before deduplication (dates, duration, defaults, flag)."""
    return raw.select(
        F.col("row_seq").cast("bigint").alias("row_seq"),
        "call_id",
        "contact_id",
        "call_owner_name",
        parse_day_first(_as_text(raw, "call_start_time")).alias("call_start_time"),
        whole_number_or_zero(_as_text(raw, _duration_column(raw))).alias("duration_seconds"),
        F.coalesce(F.col("call_status"), F.lit(CALL_STATUS_DEFAULT)).alias("call_status"),
        F.coalesce(F.col("call_type"), F.lit(CALL_TYPE_DEFAULT)).alias("call_type"),
        "outgoing_call_status",
        normalize_flag(_as_text(raw, "scheduled_in_crm")).alias("scheduled_in_crm"),
        "dialled_number",
        "tag",
    )


def clean_calls(raw: DataFrame) -> DataFrame:
    """Typed calls; hidden duplicates across call and contact ids removed."""
    return keep_first(type_calls(raw), CALL_IDS)


def type_contacts(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("row_seq").cast("bigint").alias("row_seq"),
        "contact_id",
        F.coalesce(F.col("contact_owner_name"), F.lit(OWNER_DEFAULT)).alias("contact_owner_name"),
        parse_day_first(_as_text(raw, "created_time")).alias("created_time"),
        parse_day_first(_as_text(raw, "modified_time")).alias("modified_time"),
    )


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Typed contacts; rows equal but for the contact id collapse to the first."""
    return keep_first(type_contacts(raw), CONTACT_IDS)


def type_deals(raw: DataFrame) -> DataFrame:
    """Typed deals before the chronology filter and deduplication."""
    return raw.select(
        F.col("row_seq").cast("bigint").alias("row_seq"),
        "deal_id",
        "contact_name",
        "deal_owner_name",
        "created_by",
        parse_day_first(_as_text(raw, "created_time")).alias("created_time"),
        parse_day_first(_as_text(raw, "closing_date")).alias("closing_date"),
        F.coalesce(F.col("stage"), F.lit(STAGE_DEFAULT)).alias("stage"),
        "quality",
        "lost_reason",
        "source",
        "campaign",
        "content",
        "term",
        "page",
        F.coalesce(F.col("product"), F.lit(PRODUCT_DEFAULT)).alias("product"),
        "education_type",
        "payment_type",
        F.coalesce(F.col("city"), F.lit(CITY_DEFAULT)).alias("city"),
        "level_of_deutsch",
        integer_text(_as_text(raw, "course_duration")).alias("course_duration"),
        integer_text(_as_text(raw, "months_of_study")).alias("months_of_study"),
        money_or_zero(_as_text(raw, "initial_amount_paid")).alias("initial_amount_paid"),
        money_or_zero(_as_text(raw, "offer_total_amount")).alias("offer_total_amount"),
        "sla",
    )


def chronology_ok(created, closing):
    """Kept when created <= closing, or there is no closing date."""
    return closing.isNull() | F.coalesce(created <= closing, F.lit(False))


def clean_deals(raw: DataFrame) -> DataFrame:
    """Typed deals closed no earlier than created, without duplicates.

    Both times are value columns, so every row of a duplicate group passes
    or fails the chronology rule together: dropping failing groups after the
    dedup gives the same rows as filtering first.
    """
    typed = type_deals(raw)
    return keep_first(typed, DEAL_IDS,
                      keep_group=chronology_ok(F.col("created_time"), F.col("closing_date")))


def type_spend(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_day_first(_as_text(raw, "spend_date")).alias("spend_date"),
        F.coalesce(F.col("source"), F.lit(SPEND_LABEL_DEFAULT)).alias("source"),
        F.coalesce(F.col("campaign"), F.lit(SPEND_LABEL_DEFAULT)).alias("campaign"),
        whole_number_or_zero(_as_text(raw, "impressions")).alias("impressions"),
        whole_number_or_zero(_as_text(raw, "clicks")).alias("clicks"),
        money_or_zero(_as_text(raw, "spend")).alias("spend"),
    )


def clean_spend(raw: DataFrame) -> DataFrame:
    """Typed spend lines as a set: exact repeats collapse into one."""
    return type_spend(raw).distinct()


def enrich_deals(deals: DataFrame) -> DataFrame:
    """Cleaned deals plus the paid flag and the cleaned level, city and product."""
    return deals.select(
        "*",
        is_paid(F.col("stage"), F.col("initial_amount_paid")).alias("is_paid"),
        level_label(F.col("level_of_deutsch")).alias("level_clean"),
        city_label(F.col("city")).alias("city_clean"),
        strip_text(F.col("product")).alias("product_clean"),
    )


def enriched_deals_table(deals: DataFrame) -> DataFrame:
    """The shared labels per cleaned deal, keyed by ``row_seq``."""
    return enrich_deals(deals).select(
        "row_seq", "deal_id", "is_paid", "level_clean", "city_clean", "product_clean"
    )


def cleaning_report(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Per table: rows before and after cleaning, rows removed and drop share.

    ``pairs`` holds (table name, raw, cleaned). Each side is one global count
    (partial counts per task, one tiny final merge); the counts are stacked
    and folded per table, so no data is joined.
    """
    sides = []
    for name, raw, clean in pairs:
        sides.append(raw.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.col("n").alias("rows_before"),
            F.lit(0).cast("bigint").alias("rows_after")))
        sides.append(clean.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("rows_before"),
            F.col("n").alias("rows_after")))
    stacked = sides[0]
    for side in sides[1:]:
        stacked = stacked.unionByName(side)
    out = stacked.groupBy("table_name").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    deleted = F.col("rows_before") - F.col("rows_after")
    share = 100.0 * deleted.cast("double") / F.col("rows_before").cast("double")
    drop = F.when(F.col("rows_before") > 0, F.rint(share * 10.0) / 10.0).otherwise(F.lit(0.0))
    return out.select(
        "table_name",
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        deleted.cast("bigint").alias("rows_deleted"),
        drop.alias("drop_pct"),
    )


# Header names of spreadsheet exports -> column names of the raw tables. Where
# a list holds several headers, the first one present wins (``Created_Time``
# over ``Created Time``; ``Created By`` stands in for a missing deal owner).
EXPORT_HEADERS = {
    "crm_calls": {
        "call_id": ["Id"],
        "contact_id": ["CONTACTID"],
        "call_owner_name": ["Call Owner Name"],
        "call_start_time": ["Call Start Time"],
        "call_duration_seconds": ["Call Duration (in seconds)"],
        "call_status": ["Call Status"],
        "call_type": ["Call Type"],
        "outgoing_call_status": ["Outgoing Call Status"],
        "scheduled_in_crm": ["Scheduled in CRM"],
        "dialled_number": ["Dialled Number"],
        "tag": ["Tag"],
    },
    "crm_contacts": {
        "contact_id": ["Id"],
        "contact_owner_name": ["Contact Owner Name"],
        "created_time": ["Created Time"],
        "modified_time": ["Modified Time"],
    },
    "crm_deals": {
        "deal_id": ["Id"],
        "contact_name": ["Contact Name"],
        "deal_owner_name": ["Deal Owner Name", "Created By"],
        "created_by": ["Created By"],
        "created_time": ["Created_Time", "Created Time"],
        "closing_date": ["Closing Date"],
        "stage": ["Stage"],
        "quality": ["Quality"],
        "lost_reason": ["Lost Reason"],
        "source": ["Source"],
        "campaign": ["Campaign"],
        "content": ["Content"],
        "term": ["Term"],
        "page": ["Page"],
        "product": ["Product"],
        "education_type": ["Education Type"],
        "payment_type": ["Payment Type"],
        "city": ["City"],
        "level_of_deutsch": ["Level of Deutsch"],
        "course_duration": ["Course duration"],
        "months_of_study": ["Months of study"],
        "initial_amount_paid": ["Initial Amount Paid"],
        "offer_total_amount": ["Offer Total Amount"],
        "sla": ["SLA"],
    },
    "ad_spend": {
        "spend_date": ["Date"],
        "source": ["Source"],
        "campaign": ["Campaign"],
        "impressions": ["Impressions"],
        "clicks": ["Clicks"],
        "spend": ["Spend"],
    },
}


def normalize_columns(df: DataFrame, headers: dict[str, list[str]]) -> DataFrame:
    """Rename export headers to table columns.

    Header names are compared after stripping white space. For each target
    column the first listed header present is used; a target that is already
    a column name is kept as it is; a target with no header becomes a null
    text column. Columns that match no target pass through unchanged.
    """
    stripped = {c.strip(STRIP_CHARS): c for c in reversed(df.columns)}
    used = set()
    cols = []
    for target, options in headers.items():
        source = next((stripped[o] for o in [target, *options] if o in stripped), None)
        if source is None:
            cols.append(F.lit(None).cast("string").alias(target))
        else:
            cols.append(F.col(f"`{source}`").alias(target))
            used.add(source)
    alias_sources = {stripped[o] for opts in headers.values() for o in opts if o in stripped}
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used and c not in alias_sources]
    return df.select(*cols, *rest)
