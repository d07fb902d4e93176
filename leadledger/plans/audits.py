"""Data-quality audits of the raw exports and of what cleaning removes.

They explain the cleaning: which cells are empty or hold a null marker, which
dates cannot be read, what money texts turn into, which deals the
chronology rule rejects, which rows dedup merges, and which deals point at no
contact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.functions import iso_only, money_or_zero, parse_day_first, parse_money_text
from leadledger.operators.dedup import duplicate_groups
from leadledger.plans.cleaning import chronology_ok, type_calls, type_deals
from leadledger.schemas import CALL_IDS, DEAL_IDS, NULL_TOKENS, RAW_DATE_COLUMNS


def null_token_audit(raw: DataFrame, table: str) -> DataFrame:
    """Per column (``row_seq`` excluded): null cells, null-marker cells, filled cells."""
    columns = [c for c in raw.columns if c != "row_seq"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isin(*NULL_TOKENS)).alias(f"{c}__token"),
        ]
    one = raw.agg(*aggs)
    names = ("column_name", "null_cells", "token_cells")
    rows = one.select(
        "_rows",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias(names[0]), F.col(f"{c}__null").alias(names[1]),
                     F.col(f"{c}__token").alias(names[2]))
            for c in columns
        ])),
    )
    return rows.select(
        F.lit(table).alias("table_name"),
        "column_name",
        "null_cells",
        "token_cells",
        (F.col("_rows") - F.col("null_cells") - F.col("token_cells")).alias("filled_cells"),
    )


def raw_null_token_audit(raws: dict[str, DataFrame]) -> DataFrame:
    """:func:`null_token_audit` over several raw tables, by raw table name."""
    parts = [null_token_audit(df, name) for name, df in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unparseable_dates_audit(raws: dict[str, DataFrame]) -> DataFrame:
    """Per raw date column: filled cells, unreadable ones, ISO-only ones, parsed range.

    One aggregation pass per table covers all of its date columns.
    """
    parts = []
    names = ("column_name", "non_null_cells", "unparseable_cells", "iso_cells", "min_time", "max_time")
    for table in dict.fromkeys(t for t, _ in RAW_DATE_COLUMNS):
        if table not in raws:
            continue
        columns = [c for t, c in RAW_DATE_COLUMNS if t == table]
        aggs = []
        for c in columns:
            text = F.col(c)
            parsed = parse_day_first(text)
            aggs += [
                F.count(text).alias(f"{c}__filled"),
                F.count_if(text.isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
                F.count_if(iso_only(text)).alias(f"{c}__iso"),
                F.min(parsed).alias(f"{c}__min"),
                F.max(parsed).alias(f"{c}__max"),
            ]
        one = raws[table].agg(*aggs)
        rows = one.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias(names[0]), F.col(f"{c}__filled").alias(names[1]),
                     F.col(f"{c}__bad").alias(names[2]), F.col(f"{c}__iso").alias(names[3]),
                     F.col(f"{c}__min").alias(names[4]), F.col(f"{c}__max").alias(names[5]))
            for c in columns
        ])))
        parts.append(rows.select(F.lit(table).alias("table_name"), *names))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def money_text_audit(raw_deals: DataFrame, raw_spend: DataFrame) -> DataFrame:
    """Per raw money text: rows, the cleaning's reading and the lenient reading.

    Texts are counted first (one row per distinct text and column); both
    readings are computed on those distinct texts only.
    """
    def texts_of(raw: DataFrame, *columns: str) -> DataFrame:
        return raw.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns])))

    texts = texts_of(raw_deals, "initial_amount_paid", "offer_total_amount").unionByName(texts_of(raw_spend, "spend"))
    counted = texts.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "column_name",
        "raw_text",
        "rows",
        money_or_zero(F.col("raw_text")).alias("coerced_amount"),
        parse_money_text(F.col("raw_text")).alias("parsed_amount"),
    )


def deals_chronology_rejects(raw_deals: DataFrame) -> DataFrame:
    """Raw deals that cleaning drops for closing before creation, with the reason."""
    typed = type_deals(raw_deals)
    rejected = typed.where(~chronology_ok(F.col("created_time"), F.col("closing_date")))
    reason = F.when(F.col("created_time").isNull(), F.lit("missing_created_time")).otherwise(
        F.lit("closed_before_created")
    )
    return rejected.select("row_seq", "deal_id", "created_time", "closing_date", reason.alias("reason"))


def deal_hidden_duplicates(raw_deals: DataFrame) -> DataFrame:
    """Groups of typed, chronology-valid deals that dedup merges, with the survivor."""
    typed = type_deals(raw_deals)
    groups = duplicate_groups(typed, DEAL_IDS, "deal_id",
                              keep_group=chronology_ok(F.col("created_time"), F.col("closing_date")))
    return groups.select(
        "survivor_row_seq", "survivor_deal_id", "group_rows",
        F.col("distinct_values").alias("distinct_deal_ids"), "removed_rows",
    )


def call_hidden_duplicates(raw_calls: DataFrame) -> DataFrame:
    """Groups of typed calls that dedup merges across call ids and contacts."""
    groups = duplicate_groups(type_calls(raw_calls), CALL_IDS, "call_id",
                              distinct_of=F.col("contact_id"))
    return groups.select(
        "survivor_row_seq", "survivor_call_id", "group_rows",
        F.col("distinct_values").alias("distinct_contacts"), "removed_rows",
    )


def deal_contact_orphans(deals: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cleaned deals with no contact, or whose contact is not a cleaned contact.

    A left anti join on the contact id keeps both, as a null id matches nothing; adaptive
    execution splits a skewed contact (the shared switchboard) across tasks.
    """
    known = contacts.select(F.col("contact_id").alias("contact_name"))
    reason = F.when(F.col("contact_name").isNull(), "missing_contact").otherwise("unknown_contact")
    return deals.join(known, "contact_name", "left_anti").select(
        "row_seq", "deal_id", "contact_name", reason.alias("reason"))
