"""Structured Streaming versions of the cleaners and the live dashboards.

New exports land in a folder, as files or as folders of part files; each stream
picks up those of its own table by name with the file source, and a
``foreachBatch`` sink keeps a cleaned table that always equals a batch clean
of every row seen so far:

* calls and deals: each micro-batch is merged into a bucketed keep-first
  table (:func:`leadledger.operators.upsert.merge_rows`), so a late row with a
  smaller ``row_seq`` still replaces a later duplicate;
* spend lines: streaming ``dropDuplicates`` keeps the set of lines seen in
  the state store and emits only first occurrences, which are appended;
* monthly deal counts: deduplicated deals are counted per month by a
  streaming aggregation; late rows update their own (earlier) month.

The streaming checkpoint plus idempotent sinks give exactly-once tables:
a batch replayed after a failure rewrites what it wrote before. No watermark
is set, because no row may be dropped for lateness; state therefore holds
one entry per distinct line or deal (use the RocksDB state store provider for
large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadledger.operators.dedup import value_columns
from leadledger.operators.upsert import (
    finish_replacements,
    merge_rows,
    read_batches,
    read_stored,
    replace_rows,
    write_batch,
)
from leadledger.plans.cleaning import chronology_ok, type_calls, type_deals, type_spend
from leadledger.schemas import CALL_IDS, CLEAN_SPEND, DEAL_IDS, RAW_SCHEMAS
from leadledger.streaming.dashboard import update_dashboard


def read_export_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the exports of one raw table from ``folder`` (declared all-text schema).

    ``file_glob`` matches files, or folders whose part files make up one export.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A filter on file names would miss the part files of a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or f'{name}*.parquet'}")


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_calls_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                       available_now: bool = True, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the cleaned calls table at ``table_path`` up to date with new call exports."""
    raw = read_export_stream(spark, folder, "crm_calls", file_glob, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, type_calls(batch), table_path, CALL_IDS)

    return _start(raw, upsert, checkpoint, available_now)


def _valid_deals(raw: DataFrame) -> DataFrame:
    typed = type_deals(raw)
    return typed.where(chronology_ok(F.col("created_time"), F.col("closing_date")))


def clean_deals_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                       available_now: bool = True, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the cleaned deals table at ``table_path`` up to date with new deal exports."""
    raw = read_export_stream(spark, folder, "crm_deals", file_glob, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, _valid_deals(batch), table_path, DEAL_IDS)

    return _start(raw, upsert, checkpoint, available_now)


def spend_dedup_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                       available_now: bool = True, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each typed spend line the first time it is seen, however late."""
    raw = read_export_stream(spark, folder, "ad_spend", file_glob, max_files_per_trigger)
    first_seen = type_spend(raw).dropDuplicates()

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    return _start(first_seen, append, checkpoint, available_now)


def read_spend_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The spend lines appended by :func:`spend_dedup_stream` (empty before any)."""
    return read_batches(spark, table_path, CLEAN_SPEND)


def monthly_deal_counts_stream(spark: SparkSession, folder: str, table_path: str,
                               checkpoint: str, available_now: bool = True,
                               file_glob: str | None = None,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain deals created per month; late rows update their own month.

    A dedup group of deals shares its creation time, so counting distinct
    duplicate groups per month equals counting cleaned deals per month,
    whichever copy arrives first.
    """
    raw = read_export_stream(spark, folder, "crm_deals", file_glob, max_files_per_trigger)
    valid = _valid_deals(raw).where(F.col("created_time").isNotNull())
    keys = value_columns(valid, DEAL_IDS, "row_seq")
    groups = valid.dropDuplicates(keys)
    counts = groups.groupBy(F.trunc(F.to_date("created_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deals")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        finish_replacements(session, table_path)
        changed = batch.select("month", F.col("deals").cast("bigint"))
        stored = read_stored(session, table_path)
        if stored is not None:
            kept = stored.join(changed.select("month"), "month", "left_anti")
            changed = kept.unionByName(changed)
        replace_rows(changed, table_path)  # one row per month, rewritten whole

    return _start(counts, upsert, checkpoint, available_now, output_mode="update")


def kpi_dashboard_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         available_now: bool = True, deal_glob: str | None = None,
                         spend_glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep cleaned deals, cleaned spend and the one-row dashboard current.

    Both exports are read in one query (their rows tagged by kind), so each
    micro-batch updates the two cleaned tables and then the dashboard. Only the buckets
    that a batch touched are read again (see :mod:`leadledger.streaming.dashboard`).
    """
    deals = read_export_stream(spark, folder, "crm_deals", deal_glob, max_files_per_trigger)
    spend = read_export_stream(spark, folder, "ad_spend", spend_glob, max_files_per_trigger)
    tagged = deals.withColumn("_kind", F.lit("deal")).unionByName(
        spend.withColumn("_kind", F.lit("spend")), allowMissingColumns=True
    )
    deal_cols = RAW_SCHEMAS["crm_deals"].fieldNames()
    spend_cols = RAW_SCHEMAS["ad_spend"].fieldNames()

    def update(batch: DataFrame, batch_id: int) -> None:
        valid = _valid_deals(batch.where(F.col("_kind") == "deal").select(*deal_cols))
        lines = type_spend(batch.where(F.col("_kind") == "spend").select(*spend_cols))
        update_dashboard(batch.sparkSession, out_dir, valid, lines)

    return _start(tagged, update, checkpoint, available_now)
