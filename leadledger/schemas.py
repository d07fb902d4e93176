"""Declared schemas, default labels and text patterns shared by every job.

Raw exports are read with an all-text schema (plus the ``row_seq`` file-order
column) so nothing is inferred; cleaned tables have one flat typed schema each.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("crm_calls", "crm_contacts", "crm_deals", "ad_spend")

# Short names used in reports about the four cleaned tables.
TABLE_LABELS = {
    "crm_calls": "calls",
    "crm_contacts": "contacts",
    "crm_deals": "deals",
    "ad_spend": "spend",
}


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


_ROW_SEQ = T.StructField("row_seq", T.LongType(), True)

RAW_CALLS = T.StructType(
    [_ROW_SEQ]
    + _text(
        "call_id", "contact_id", "call_owner_name", "call_start_time",
        "call_duration_seconds", "call_status", "call_type", "outgoing_call_status",
        "scheduled_in_crm", "dialled_number", "tag",
    )
)

RAW_CONTACTS = T.StructType(
    [_ROW_SEQ] + _text("contact_id", "contact_owner_name", "created_time", "modified_time")
)

RAW_DEALS = T.StructType(
    [_ROW_SEQ]
    + _text(
        "deal_id", "contact_name", "deal_owner_name", "created_by", "created_time",
        "closing_date", "stage", "quality", "lost_reason", "source", "campaign",
        "content", "term", "page", "product", "education_type", "payment_type",
        "city", "level_of_deutsch", "course_duration", "months_of_study",
        "initial_amount_paid", "offer_total_amount", "sla",
    )
)

RAW_SPEND = T.StructType(
    _text("spend_date", "source", "campaign", "impressions", "clicks", "spend")
)

RAW_SCHEMAS = {
    "crm_calls": RAW_CALLS,
    "crm_contacts": RAW_CONTACTS,
    "crm_deals": RAW_DEALS,
    "ad_spend": RAW_SPEND,
}

MONEY = T.DecimalType(18, 2)

CLEAN_CALLS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("contact_id", T.StringType()),
    T.StructField("call_owner_name", T.StringType()),
    T.StructField("call_start_time", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("outgoing_call_status", T.StringType()),
    T.StructField("scheduled_in_crm", T.IntegerType()),
    T.StructField("dialled_number", T.StringType()),
    T.StructField("tag", T.StringType()),
])

CLEAN_CONTACTS = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("contact_id", T.StringType()),
    T.StructField("contact_owner_name", T.StringType()),
    T.StructField("created_time", T.TimestampNTZType()),
    T.StructField("modified_time", T.TimestampNTZType()),
])

CLEAN_DEALS = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("deal_id", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("deal_owner_name", T.StringType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("created_time", T.TimestampNTZType()),
        T.StructField("closing_date", T.TimestampNTZType()),
    ]
    + _text(
        "stage", "quality", "lost_reason", "source", "campaign", "content", "term",
        "page", "product", "education_type", "payment_type", "city", "level_of_deutsch",
    )
    + [
        T.StructField("course_duration", T.IntegerType()),
        T.StructField("months_of_study", T.IntegerType()),
        T.StructField("initial_amount_paid", MONEY),
        T.StructField("offer_total_amount", MONEY),
        T.StructField("sla", T.StringType()),
    ]
)

CLEAN_SPEND = T.StructType([
    T.StructField("spend_date", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("spend", MONEY),
])

CLEAN_SCHEMAS = {
    "crm_calls": CLEAN_CALLS,
    "crm_contacts": CLEAN_CONTACTS,
    "crm_deals": CLEAN_DEALS,
    "ad_spend": CLEAN_SPEND,
}

# Date/time columns of the raw exports, per table.
RAW_DATE_COLUMNS = (
    ("crm_calls", "call_start_time"),
    ("crm_contacts", "created_time"),
    ("crm_contacts", "modified_time"),
    ("crm_deals", "created_time"),
    ("crm_deals", "closing_date"),
    ("ad_spend", "spend_date"),
)

# Technical id columns that do not make two rows different (hidden duplicates).
CALL_IDS = ("call_id", "contact_id")
CONTACT_IDS = ("contact_id",)
DEAL_IDS = ("deal_id",)

# Texts that the standard CSV reader of the analysis step turns into nulls
# (the default missing-value markers of pandas 2.x), compared exactly.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Defaults written by cleaning in place of nulls.
CALL_STATUS_DEFAULT = "Not Answered"
CALL_TYPE_DEFAULT = "Unknown"
OWNER_DEFAULT = "Unknown"
STAGE_DEFAULT = "Unknown"
CITY_DEFAULT = "Unknown"
PRODUCT_DEFAULT = "Not Specified"
SPEND_LABEL_DEFAULT = "Unknown"

# Flag texts of "Scheduled in CRM" (Russian and English spreadsheet booleans).
FLAG_FALSE = ("ЛОЖЬ", "False")
FLAG_TRUE = ("ИСТИНА", "True")

# A deal is paid when its stage contains one of these, in any case.
PAID_STAGE_MARKERS = ("Paid", "Успешно", "Оплачено")
# A deal is lost when it has a reason or its stage contains one of these.
LOST_STAGE_MARKERS = ("Lost", "Проиграно", "Отказ")

# German level after stripping and upper-casing -> level. Latin levels map to
# themselves; Cyrillic look-alikes А, В, С and the Cyrillic Б1 map to Latin.
LEVEL_MAP = {
    "A1": "A1", "A2": "A2", "B1": "B1", "B2": "B2", "C1": "C1", "C2": "C2",
    "А1": "A1", "А2": "A2", "В1": "B1", "В2": "B2", "С1": "C1", "С2": "C2",
    "Б1": "B1",
}
LEVEL_UNDEFINED = "Undefined"

# City placeholders that mean "no city" after stripping.
CITY_PLACEHOLDERS = ("-", "—", "none", "None")
CITY_UNKNOWN = "Unknown"

# Contact owner names that stand for "no owner" in the scorecard.
OWNER_PLACEHOLDERS = ("False", "nan", "None", "")
OWNER_UNDEFINED = "Undefined"

# Characters Python's str.strip() removes: Unicode white space, including
# tabs, no-break spaces and the information separators.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Business thresholds of the call-duration analysis.
MIN_CALL_SECONDS = 90
CALL_QUANTILE = 0.99
