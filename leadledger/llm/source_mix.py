"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of about equal length. Slot k falls on the point frac(k x golden
ratio) of a line cut by the targets of the sources, and belongs to the source whose part it hits. So
every stretch of the mix has nearly the wanted shares.

A source gives exactly its target: its documents in shuffled order, whole copies first and then the start
of that order once more. These words are cut into as many equal blocks as the source has slots; its
r-th slot takes its r-th block, and a document stands where its first word does. Sources too small
for slots of their own share those of a pool.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadledger.llm.tables import WORD, settle
from leadledger.operators.ordering import number_rows

GOLDEN = 0.6180339887498949
#: Most copies of a document in the mix.
MAX_REPEATS = 3
_POOL = -1
_LEAST_SLOTS = 4  # expected slots of a source outside the pool; two always bring at least one
_STRETCH = 1 << 16  # slots that are ranked together


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source``, its ``number``, ``source_size`` and ``target`` in words.

    Sources in code point order, null last, take ``weights`` in turn. Targets share the whole
    size by weight but stop at three times their source's size; the excess is shared again by
    weight until none is above.
    """
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "number", "bigint")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    weighed = settle(ranked.select("source", "number", "source_size", weight.alias("weight")))
    most = MAX_REPEATS * F.col("source_size")
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level > most
        total, taken, rest = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        reached = (total - taken) / rest if rest else level
        if reached <= level:
            break
        level = reached
    return weighed.select("source", "number", "source_size",
                          F.least(F.col("weight") * level, most.cast("double")).alias("target"))


def _with_start(rows: DataFrame, group: str, order: str, size: str, count: int, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``start``: the sum of ``size`` over the group's rows before, by ``order`` and ``ties``.

    ``order`` holds hashes from 0 on. They cut each group into lanes that are summed apart. There are about as
    many lanes as rows in a lane, for ``count`` rows, so a large group needs no large task.
    """
    bits = count.bit_length() // 2
    laned = rows.withColumn("lane", F.shiftright(order, 63 - bits))
    lanes = laned.groupBy(group, "lane").agg(F.sum(size).alias("words"))
    upto = Window.partitionBy(group).orderBy("lane").rowsBetween(Window.unboundedPreceding, 0)
    before = lanes.select(group, "lane", (F.sum("words").over(upto) - F.col("words")).alias("before"))
    inside = Window.partitionBy(group, "lane").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (laned.withColumn("inside", F.sum(size).over(inside) - F.col(size)).join(before, [group, "lane"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("lane", "before", "inside"))


def _draw(*columns: str | Column) -> Column:
    """A hash of 61 bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 3)


def schedule_slots(streams: DataFrame, slots: int) -> DataFrame:
    """``stream``, ``rank`` (from 0) and ``slot`` of all slots; ``streams`` has ``stream`` and ``words``."""
    count, total = streams.agg(F.count(F.lit(1)), F.sum("words")).first()
    bins = max(1, 4 * count)
    lined = _with_start(streams.select("stream", "words", F.lit(0).alias("all"), _draw("stream").alias("order")),
                        "all", "order", "words", count)
    edge = lambda at: at * bins / F.lit(float(total or 1))  # where a word count lies on the line, in bins
    spans = lined.select("stream", edge(F.col("start")).alias("low"),
                         edge(F.col("start") + F.col("words")).alias("high"))
    spans = spans.select("*", F.explode(F.sequence(F.floor("low"), F.least(F.floor("high"), F.lit(bins - 1)))).alias("bin"))
    points = streams.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.expr(f"((id + 0.5D) * {GOLDEN}D % 1.0D) * {bins}").alias("point"))
    owned = points.withColumn("bin", F.floor("point")).join(spans, "bin").where("low <= point and point < high").select(
        "stream", "slot", F.floor(F.col("slot") / _STRETCH).alias("stretch"))
    counts = owned.groupBy("stream", "stretch").agg(F.count(F.lit(1)).alias("slots"))
    upto = Window.partitionBy("stream").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    before = counts.select("stream", "stretch", (F.sum("slots").over(upto) - F.col("slots")).alias("before"))
    place = F.row_number().over(Window.partitionBy("stream", "stretch").orderBy("slot"))
    return owned.withColumn("place", place).join(before, ["stream", "stretch"]).select(
        "stream", (F.col("before") + F.col("place") - 1).alias("rank"), "slot")


def _row_key(id_col: str, text_col: str) -> Column:
    """What tells rows apart: a hash that decides on the order, and the place of the row."""
    return F.struct(F.xxhash64(id_col, text_col).alias("content"), F.monotonically_increasing_id().alias("row"))


def _plan_mix(sizes: DataFrame, weights: Sequence[float], block: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Documents with their source's figures, and what the mix takes of them.

    ``sizes`` has a unique ``key`` (see :func:`_row_key`), ``source`` and ``size``. The second table has a row for each copy that the
    mix takes: ``key``, ``copy``, its first ``words``, and where it stands: ``slot`` and ``start``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = settle(mix_targets(totals, weights).withColumn("wanted", F.round("target").cast("bigint")))
    total = targets.agg(F.sum("wanted")).first()[0] or 0
    block = max(1, min(block, total // 1024))
    large = F.col("wanted") >= _LEAST_SLOTS * block
    pool, smallest = targets.agg(F.sum(F.when(~large, F.col("wanted"))), F.min_by(
        F.when(large, F.col("number")), F.when(large, F.col("wanted")))).first()
    # A pool that is too small itself joins the smallest source that is not.
    pooled = _POOL if smallest is None or (pool or 0) >= _LEAST_SLOTS * block else smallest
    of_source = targets.select(F.col("source").alias("of"), "number", "source_size", "target", "wanted",
                               F.when(large, F.col("number")).otherwise(pooled).alias("stream"))
    count = sizes.count()
    placed = sizes.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "order", _draw("key.content", F.lit(seed)))
    lined = settle(_with_start(placed, "number", "order", "size", count, ["key"]))
    whole = F.floor(F.col("wanted") / F.col("source_size"))
    rest = F.col("wanted") % F.col("source_size") - F.col("start")
    copies = lined.where("source_size > 0").select(
        "key", "stream", "order", "size", rest.alias("rest"), whole.alias("whole"),
        F.explode(F.sequence(F.lit(0), whole)).alias("copy"))
    words = F.when(F.col("copy") < F.col("whole"), F.col("size")).otherwise(F.least("size", "rest"))
    taken = copies.select("key", "stream", "copy", words.alias("words"),
                          (F.shiftleft("copy", 61) + F.col("order")).alias("order")).where("words > 0")
    taken = _with_start(taken, "stream", "order", "words", MAX_REPEATS * count, ["key"])
    streams = settle(of_source.groupBy("stream").agg(F.sum("wanted").alias("words")).where("words > 0"))
    slots = settle(schedule_slots(streams, -(-total // block)))
    blocks = streams.join(slots.groupBy("stream").agg(F.count(F.lit(1)).alias("slots")), "stream").select(
        "stream", (F.col("slots") / F.col("words")).alias("per_word"), "slots")
    rank = F.least(F.floor(F.col("start") * F.col("per_word")), F.col("slots") - 1)
    taken = taken.join(blocks, "stream").withColumn("rank", rank).join(slots, ["stream", "rank"])
    return lined, taken.select("key", "copy", "words", "slot", "start")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block: int = 1024, seed: int = 7,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document the mix takes, and where.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target`` (of the source), ``taken``
    (words, repeats counted, at most three times the size) and ``slots``, where its copies stand in the
    mix. ``block`` is the length of a slot in words; small corpora have shorter ones. Null is a source of
    its own. Documents without words take none; an empty table gives an empty one; rows that repeat an id
    or have none are documents of their own; other columns are not read. Reruns agree: the order
    comes from a hash of the id, the text and ``seed``.
    """
    sizes = settle(docs.select(_row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    lined, taken = _plan_mix(sizes, weights, block, seed)
    # At most four copies of a document: three whole ones, or two and a part.
    per_doc = taken.groupBy("key").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("slot")).alias("slots"))
    return lined.join(per_doc, "key", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block: int = 1024, seed: int = 7,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of the mix in the order of its slots, as often as :func:`mix_sources` takes them.

    Where the mix ends within a document, the row holds the words up to there. All columns stay.
    """
    rows = settle(docs.select(_row_key(id_col, text_col).alias("key"), word_count(F.col(text_col)).alias("size"),
                              F.struct("*").alias("doc")))
    _, taken = _plan_mix(rows.select("key", F.col(f"doc.`{source_col}`").alias("source"), "size"), weights, block, seed)
    # Hashing the small side spares a sort of whole texts.
    mixed = rows.join(taken.hint("shuffle_hash"), "key").orderBy("slot", "start", "copy")
    text = F.col(f"doc.`{text_col}`")
    start = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"(?s)[\x20\x09-\x0D]*" + WORD), 0),
                                 F.lit(1), F.greatest(F.col("words"), F.lit(1)).cast("int")), "")
    cut = F.when(F.col("words") >= F.col("size"), text).otherwise(start)
    return mixed.select(*[(cut if c == text_col else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
