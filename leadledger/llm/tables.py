"""Helpers that the corpus operators share: reading, cutting lineage and cutting long texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from leadledger.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space (Java and Python syntax).
WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(r"[\x20\x09-\x0D]")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so losing an executor repeats nothing
    that came before.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bound_batches(spark: SparkSession, size: str = "2m") -> None:
    """Hand texts to Python workers in batches of about ``size`` bytes, for the rest of the session.

    Batches are counted in rows otherwise, and long texts make some of them very large.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def text_pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, each but the first starting with white space.

    No piece boundary lies inside a word, so a word longer than ``size`` makes
    a longer piece.
    """
    at = 0
    while len(text) - at > size:
        cut = _SPACE.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def text_groups(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of an Arrow array (null: empty) in order, in lists of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + size)))
        yield [t or "" for t in texts.slice(at, upto - at).to_pylist()]
        at = upto
