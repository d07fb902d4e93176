"""Merges lose no row: after a stop, with changed columns, and while the table grows."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from leadledger.operators import upsert
from leadledger.plans import jobs
from leadledger.schemas import RAW_DEALS


def _rows(spark, numbers):
    return spark.createDataFrame([(n, f"id{n}", n % 40) for n in numbers], "row_seq long, id string, value int")


def _stored(spark, path, *columns):
    return sorted(tuple(r) for r in upsert.read_stored(spark, path).select("row_seq", "id", "value", *columns).collect())


def test_rerun_completes_a_stopped_merge(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    upsert.merge_rows(spark, _rows(spark, range(30)), path, ["id"])
    put = upsert._put

    def stop_half_way(session, pending, table, size):
        # The state after the overwrite has removed an old bucket.
        shutil.rmtree(next(Path(table).glob("_buckets=*/_bucket=*")))
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "_put", stop_half_way)
    with pytest.raises(RuntimeError):
        upsert.merge_rows(spark, _rows(spark, range(20, 60)), path, ["id"])
    monkeypatch.setattr(upsert, "_put", put)
    upsert.merge_rows(spark, _rows(spark, range(20, 60)), path, ["id"])
    assert _stored(spark, path) == [(n, f"id{n}", n) for n in range(40)]


def test_new_and_missing_columns_keep_every_row(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    old = spark.range(200).selectExpr("id as row_seq", "concat('id', id) as id", "cast(id as int) as value")
    upsert.merge_rows(spark, old, path, ["id"])
    upsert.merge_rows(spark, spark.createDataFrame([(500, "new", 7, "x")], "row_seq long, id string, value int, note string"),
                      path, ["id"])
    # Equal to a stored row but for the new column, which is null in both.
    upsert.merge_rows(spark, spark.createDataFrame([(900, 3, "late")], "row_seq long, value int, id string"), path, ["id"])
    expected = [(n, f"id{n}", n, None) for n in range(200)] + [(500, "new", 7, "x")]
    assert _stored(spark, path, "note") == expected
    with pytest.raises(ValueError, match="value"):
        upsert.merge_rows(spark, spark.createDataFrame([(1, "a", "7")], "row_seq long, id string, value string"), path, ["id"])
    assert _stored(spark, path, "note") == expected


def test_buckets_grow_and_small_merges_stay_small(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    part = lambda low, high: spark.range(low, high).selectExpr("id as row_seq", "'x' as id", "cast(id as int) as value")
    merge = lambda rows: upsert.merge_rows(spark, rows, path, ["id"], bucket_bytes=4000)
    assert merge(part(0, 100)) is None and upsert.stored_buckets(spark, path) == 8
    merge(part(100, 20_000))
    assert merge(part(20_000, 20_001)) is None  # the table had outgrown its buckets
    buckets = upsert.stored_buckets(spark, path)
    assert buckets >= 32 and len(merge(part(20_001, 20_003))) <= 2
    assert upsert.stored_buckets(spark, path) == buckets
    assert _stored(spark, path) == [(n, "x", n) for n in range(20_003)]
    assert merge(part(0, 0)) == []


def test_an_export_in_one_block_is_typed_by_many_tasks(spark, scratch_dir, monkeypatch):
    # Deals made up for the test; every tenth closes before it was created.
    made = {"row_seq": F.col("id"), "deal_id": F.concat(F.lit("d"), "id"), "created_time": F.lit("05.03.2024 10:00"),
            "closing_date": F.when(F.col("id") % 10 == 0, "01.03.2024").otherwise("09.03.2024"),
            "contact_name": F.concat(F.lit("c"), "id")}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_DEALS]
    spark.range(0, 400, 1, 1).select(*columns).write.parquet(f"{scratch_dir}/export")
    merge, tasks = upsert.merge_rows, []

    def watched(session, rows, *args, **options):
        tasks.append(rows.select(F.spark_partition_id()).distinct().count())
        return merge(session, rows, *args, **options)

    monkeypatch.setattr(upsert, "merge_rows", watched)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # else so few rows would share one task
    try:
        jobs.merge_deals_export(spark, spark.read.schema(RAW_DEALS).parquet(f"{scratch_dir}/export"), f"{scratch_dir}/deals")
    finally:
        spark.conf.unset(setting)
    assert tasks[0] > 1
    stored = jobs.read_merged_deals(spark, f"{scratch_dir}/deals")
    assert sorted(r[0] for r in stored.select("row_seq").collect()) == [n for n in range(400) if n % 10]


def test_groups_can_only_be_left_out_where_the_first_row_is_kept(spark, scratch_dir):
    with pytest.raises(ValueError, match="order column"):
        upsert.merge_rows(spark, _rows(spark, range(3)), f"{scratch_dir}/table", order_col=None, keep_group=F.lit(True))
