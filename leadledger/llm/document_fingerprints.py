"""Document fingerprints with Spark's own functions, and search for near ones.

Neighbouring words form terms. Each term's hash votes on 64 signed bits with the term's
weight: its length, up to a limit, so that pairs of short function words count little. A
bit is set if the votes for it exceed those against it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.fingerprint_blocks import differing_bits, near_pairs
from leadledger.llm.tables import settle

#: Most votes that one occurrence of a term has.
MAX_WEIGHT = 16
_HALVES = 32  # one sum keeps the votes for bit i in its low half and for bit i + 32 in its high half
_PAIR = (1 << 32) | 1


def fingerprints(docs: DataFrame, id_cols: Sequence[str] = ("doc_id",),
                 text_col: str = "text") -> DataFrame:
    """``id_cols`` and ``fingerprint`` (bigint) of each document.

    Words are counted where they stand: a task sums the votes of its own documents, and only
    these sums are shuffled. Equal texts have equal fingerprints; texts without words,
    empty or null, have zero. Rows with equal ids count as one document with all their words. An
    empty table gives an empty one; other columns are not read.
    """
    words = F.array_remove(F.split(F.lower(F.col(text_col)), r"[\x20\x09-\x0D]+"), "")
    terms = (
        docs.select(*id_cols, words.alias("_words"))
        .select(*id_cols, F.explode_outer(F.arrays_zip(
            F.col("_words").alias("left"),
            F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("right")))
            .alias("_term"))
        .select(
            *id_cols,
            F.xxhash64("_term.left", "_term.right").alias("_hash"),
            F.least(F.lit(MAX_WEIGHT), F.coalesce(F.octet_length("_term.left"), F.lit(0))
                    + F.coalesce(F.octet_length("_term.right"), F.lit(0))).cast("bigint")
            .alias("_weight"))
    )
    votes = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("_weight"))
             .alias(f"_votes{i}") for i in range(_HALVES)]
    sums = terms.groupBy(*id_cols).agg(F.sum("_weight").alias("_all"), *votes)

    def bit(i: int) -> Column:
        both = F.col(f"_votes{i % _HALVES}")
        won = both.bitwiseAND(F.lit((1 << 32) - 1)) if i < _HALVES else F.shiftrightunsigned(both, 32)
        return F.shiftleft(F.when(2 * won > F.col("_all"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"), i)

    found = bit(0)
    for i in range(1, 64):
        found = found.bitwiseOR(bit(i))
    return sums.select(*id_cols, found.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - differing_bits(a, b) / 64


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def first_near(prints: DataFrame, id_col: str = "doc_id", radius: int = 2) -> DataFrame:
    """``prints`` with ``near_id`` and ``near``, from all pairs within ``radius`` bits.

    ``near_id`` is the smallest id whose fingerprint is near; the document itself and exact copies
    count, so it is never null. ``near`` holds all other near fingerprints in order. Only the
    document with the smallest id of each fingerprint has it, and it is null for copies:
    their neighbours are the same. The search goes through permuted block tables (see
    ``fingerprint_blocks``) over distinct fingerprints.
    """
    distinct = settle(prints.groupBy("fingerprint").agg(F.min(id_col).alias("id")))
    pairs = settle(near_pairs(distinct, radius))
    found = (pairs.select("left", "right", "right_id").union(pairs.select("right", "left", "left_id"))
             .toDF("of", "other", "other_id").groupBy("of")
             .agg(F.min("other_id").alias("low"), F.sort_array(F.collect_list("other")).alias("others")))
    near = distinct.join(found, F.col("fingerprint") == F.col("of"), "left").select(
        "fingerprint", F.col("id").alias("first_id"), F.least("low", "id").alias("near_id"),
        F.coalesce("others", F.array().cast("array<bigint>")).alias("others"))
    own = F.when(prints[f"`{id_col}`"] == F.col("first_id"), F.col("others"))
    return prints.join(near, "fingerprint").select(
        *[prints[f"`{c}`"] for c in prints.columns], "near_id", own.alias("near"))
