"""Merging new rows into a stored keep-first (or distinct) table.

The stored table is Parquet, cut into buckets by a hash of the columns that decide whether two rows
are duplicates. A merge

1. completes an earlier merge that stopped half-way,
2. reduces the new rows to one winner per duplicate group,
3. reads only the stored buckets those rows fall into,
4. keeps the first row (smallest order value) per group over both,
5. writes the result to a pending folder beside the table, and
6. overwrites just those buckets from it (dynamic partition overwrite).

The number of buckets grows with the table, so that a small merge rewrites a small share of it. Then,
and when an export brings a new column, the whole table is written anew; rows from before have
null in the new column.

A merge is idempotent: merging the same rows again, or rerunning a merge
that stopped part-way, leaves the same table. Rows that lose to a stored
row never replace it; a new row with a smaller order value does.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadledger.operators.dedup import keep_first, value_columns

#: Stored with each row; the bucket follows from it and from the number of buckets.
HASH, BUCKETS, BUCKET = "_hash", "_buckets", "_bucket"
LEAST_BUCKETS = 8
#: Size that buckets get when the whole table is written; at twice that, their number grows.
BUCKET_BYTES = 64 << 20


def _file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path in its terms."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the table's files; 0 means that there is no table."""
    fs, where = _file_system(spark, path)
    return fs.getContentSummary(where).getLength() if fs.exists(where) else 0


def stored_buckets(spark: SparkSession, path: str) -> int:
    """How many buckets the table has; 0 if it is absent or has none."""
    fs, where = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(where)] if fs.exists(where) else []
    return max((int(name.partition("=")[2]) for name in names if name.startswith(f"{BUCKETS}=")), default=0)


def read_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table without its bucket columns.

    Before the first merge it is None, or an empty table of ``schema``.
    """
    if stored_bytes(spark, path):
        return spark.read.parquet(path).drop(HASH, BUCKETS, BUCKET)
    return spark.createDataFrame([], schema) if schema is not None else None


def read_buckets(spark: SparkSession, path: str, touched: Sequence[int] | None) -> DataFrame:
    """Rows of some buckets, or of all (None), with their hash and bucket number."""
    rows = spark.read.parquet(path).drop(BUCKETS)
    return rows if touched is None else rows.where(F.col(BUCKET).isin(list(touched)))


def with_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the hash of its ``keys``; nulls leave the hash as it is, as missing columns do."""
    return df.withColumn(HASH, F.xxhash64(*[F.col(k) for k in keys]))


def bucket_of(buckets: int):
    return F.pmod(F.col(HASH), F.lit(buckets)).cast("int")


def _put(spark: SparkSession, pending: str, path: str, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Replace what the pending rows stand for: their buckets, or the whole table.

    The pending folder's name says how many buckets the table has (0: as many as suit its size), and
    whether the rows are all of the table.
    """
    rows = spark.read.parquet(pending)
    if HASH not in rows.columns:
        rows.write.mode("overwrite").parquet(path)
        return
    number, extent, _ = pending.rstrip("/").rpartition("/")[2].split("-")
    buckets, mode = int(number) or LEAST_BUCKETS, "static" if extent == "all" else "dynamic"
    while number == "0" and buckets * bucket_bytes < stored_bytes(spark, pending):
        buckets *= 2
    # Small buckets get one file each; adaptive execution splits large ones over several tasks.
    (rows.withColumn(BUCKETS, F.lit(buckets)).withColumn(BUCKET, bucket_of(buckets)).hint("rebalance", F.col(BUCKET))
     .write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(BUCKETS, BUCKET).parquet(path))


def replace_rows(df: DataFrame, path: str, buckets: int = 0, bucket_bytes: int = BUCKET_BYTES,
                 whole: bool = False) -> None:
    """Put ``df`` in the place of its buckets in a table of ``buckets``, or of the ``whole`` table.

    Without ``buckets`` the whole table is replaced, and gets as many as suit its size.

    Overwriting removes old files before the new ones are in place. So the rows are first
    written whole to ``<path>.pending``; if the run stops before they are in place,
    :func:`finish_replacements` completes it.
    """
    spark = df.sparkSession
    pending = f"{path}.pending/{buckets}-{'all' if whole or not buckets else 'some'}-{uuid.uuid4().hex}"
    df.write.parquet(pending)
    _put(spark, pending, path, bucket_bytes)
    fs, folder = _file_system(spark, pending)
    fs.delete(folder, True)


def finish_replacements(spark: SparkSession, path: str) -> None:
    """Complete what a stopped run had written but not put in place; call it before reading."""
    fs, folder = _file_system(spark, f"{path}.pending")
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        pending = status.getPath().toString()
        done = _file_system(spark, f"{pending}/_APPLIED")[1]
        if fs.exists(_file_system(spark, f"{pending}/_SUCCESS")[1]) and not fs.exists(done):
            _put(spark, pending, path)
            fs.create(done).close()


def _aligned(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``rows`` with the columns of the ``stored`` table first, null where they lack them."""
    if stored is None:
        return rows
    known = {f.name: f.dataType for f in stored.schema if f.name not in (HASH, BUCKET)}
    for field in rows.schema:
        if known.get(field.name, field.dataType) != field.dataType:
            raise ValueError(f"column {field.name} is {known[field.name].simpleString()} in the stored table, "
                             f"but {field.dataType.simpleString()} in the new rows")
    old = [F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in known.items()]
    return rows.select(*old, *[F.col(f"`{c}`") for c in rows.columns if c not in known])


def merge_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    ignore: Sequence[str] = (),
    order_col: str | None = "row_seq",
    bucket_bytes: int = BUCKET_BYTES,
    keep_group: Column | None = None,
) -> list[int] | None:
    """Merge ``rows`` into the table at ``path``; returns the buckets written, None for all.

    With ``order_col``, duplicates (equal outside ``ignore`` and ``order_col``)
    keep their first row; without it, the table is a set of distinct rows. Columns that only the new
    rows or only the stored ones have are null in the others; a column of another type is refused.
    New rows whose group fails ``keep_group`` are left out, as in :func:`keep_first`.
    """
    if keep_group is not None and order_col is None:
        raise ValueError("keep_group needs an order column")
    finish_replacements(spark, path)
    size, buckets = stored_bytes(spark, path), stored_buckets(spark, path)
    stored = read_buckets(spark, path, None) if size else None
    rows = _aligned(rows, stored)
    first = lambda df, keep=None: df.distinct() if order_col is None else keep_first(df, list(ignore), order_col, keep)
    keys = rows.columns if order_col is None else value_columns(rows, ignore, order_col)
    fresh = with_hash(first(rows, keep_group), keys).persist()
    try:
        if stored is None:
            replace_rows(fresh, path, bucket_bytes=bucket_bytes)
            return None
        # At most one number per bucket; as literals they prune the scan of the stored table.
        touched = [row[0] for row in fresh.select(bucket_of(max(1, buckets))).distinct().collect()]
        if not touched:
            return touched
        if not buckets or size > 2 * buckets * bucket_bytes or set(fresh.columns) - set(stored.columns):
            buckets, touched = 0, None
        both = read_buckets(spark, path, touched).drop(BUCKET).unionByName(fresh, allowMissingColumns=True)
        # Either side has one row per group, so there is nothing to drop before the shuffle. Rows meet by
        # their hash, which also leads the sort: it tells nearly all groups apart without reading texts.
        both = both.select(HASH, *[F.col(f"`{c}`") for c in both.columns if c != HASH]).repartition(HASH)
        replace_rows(first(both), path, buckets, bucket_bytes)
        return touched
    finally:
        fresh.unpersist()


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store ``rows`` as batch ``batch_id`` of an append-only table.

    Each batch lands in its own ``_batch`` partition, so rerunning the same
    batch after a failure replaces exactly what it wrote before.
    """
    (
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """All batches of an append-only table, without the batch column."""
    if stored_bytes(spark, path):
        return spark.read.parquet(path).drop("_batch")
    return spark.createDataFrame([], schema) if schema is not None else None
