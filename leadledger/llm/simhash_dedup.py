"""Near-duplicate documents by SimHash: fingerprints of word shingles, linked within two bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.components import connected_components
from leadledger.llm.fingerprint_blocks import near_fingerprints
from leadledger.llm.tables import settle, text_groups, text_pieces

SEED = 42


def _votes(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How many shingles of ``size`` words set each bit, and the number of shingles."""
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, length: end + 1 + length))
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64), len(hashes)


def text_fingerprint(text: str, size: int = 3) -> int:
    """Majority bits of the shingle hashes of a whole text, as a signed 64-bit number.

    A to Z are lower-cased, words are runs without ASCII white space, and a text with fewer than
    ``size`` words is one shingle. Each occurrence of a shingle votes. No words: zero.
    """
    votes, total, kept = np.zeros(64, np.int64), 0, []
    for piece in text_pieces(text):
        # bytes.lower and bytes.split know ASCII letters and white space only.
        words = [*kept, *piece.encode().lower().split()]
        if len(words) >= size:
            more, count = _votes(words, size)
            votes += more
            total += count
            kept = words[len(words) - size + 1:]
        else:
            kept = words
    if not total and kept:
        votes, total = _votes(kept, len(kept))
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, size: int = 3) -> Column:
    """Column: :func:`text_fingerprint` of ``text`` (null: empty) as bigint."""

    @F.arrow_udf("bigint")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t, size) for texts in text_groups(batch) for t in texts],
                           pa.int64())

    return fingerprints(text)


def _with_group(distinct: DataFrame) -> DataFrame:
    """``distinct`` fingerprints with ``group``: the same number for all that links connect."""
    links = near_fingerprints(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"))
    components = connected_components(links)
    return distinct.join(components, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "fingerprint")).drop("node", "component")


def near_duplicate_groups(docs: DataFrame, size: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest id that can be reached over links. Equal fingerprints are reduced to one
    row first, so a large group of copies costs no more than one text. Null and empty
    texts have fingerprint zero and are linked like others. Documents without id link others too, and a
    group of nothing else has a null ``component_id``. Repeated rows stay; an empty table
    gives an empty one; other columns are not read.
    """
    prints = settle(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), size)
                                .alias("fingerprint")))
    grouped = _with_group(settle(prints.groupBy("fingerprint").agg(F.min("id").alias("id"))))
    smallest = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
    groups = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, null ids last.

    Rows are told apart by a key of their own, so repeated and null ids lose no text and keep no copy.
    All columns stay as they are; an empty table gives an empty one.
    """
    rows = settle(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("doc"),
                              simhash(F.col(text_col), size).alias("fingerprint")))
    id_of = F.col(f"doc.`{id_col}`")
    distinct = settle(rows.groupBy("fingerprint").agg(F.min(F.struct(
        id_of.isNull().alias("unnamed"), id_of.alias("id"), F.col("key"))).alias("first")))
    kept = _with_group(distinct).groupBy("group").agg(F.min("first").alias("first")).select("first.key")
    # Hashing the small side spares a sort of whole texts.
    return rows.join(kept.hint("shuffle_hash"), "key", "left_semi").select("doc.*")
