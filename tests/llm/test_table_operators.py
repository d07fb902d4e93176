"""Links, components, mixes, chats, URL verdicts and vector search on small rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from leadledger.llm.chat_format import format_chats, formatted_text, read_turns, text_part, trained_text
from leadledger.llm.components import connected_components
from leadledger.llm.document_fingerprints import fingerprints, first_near
from leadledger.llm.fingerprint_blocks import near_fingerprints, near_pairs
from leadledger.llm.source_mix import mix_sources, mixed_documents
from leadledger.llm.vector_search import nearest_vectors


def test_near_fingerprints_keep_every_link_in_crowds_too(spark):
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(5)]
    prints = {c ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for c in centres for _ in range(60)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    plain = {i: min([j for j, q in rows if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2]) for i, p in rows}
    table = spark.createDataFrame(rows, "id long, fingerprint long")
    for crowd in (4, 1000):
        links = near_fingerprints(table, crowd).collect()
        assert all(((rows[a][1] ^ rows[b][1]) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
        lowest = {i: i for i, _ in rows}
        for a, b in links:
            lowest[a] = min(lowest[a], b)
        assert lowest == plain


def test_near_pairs_are_complete_for_any_radius(spark):
    draw = random.Random(2)
    centres = [draw.getrandbits(63) for _ in range(4)]
    prints = sorted({c ^ sum({1 << draw.randrange(63) for _ in range(2)}) for c in centres for _ in range(12)})
    table = spark.createDataFrame([*enumerate(prints)], "id long, fingerprint long")
    for radius in (0, 1, 2, 3):
        plain = {(p, q) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= radius}
        for crowd in (3, 1000):
            found = [(r.left, r.right) for r in near_pairs(table, radius, crowd).collect()]
            assert len(found) == len(plain) and set(found) == plain


def test_a_document_between_two_others_lists_both(spark):
    prints = spark.createDataFrame([(1, 0b0011), (2, 0b1100_0000), (3, 0b0100_0001), (4, 0b0100_0001)],
                                   "doc_id long, fingerprint long")
    rows = {r.doc_id: (r.near_id, r.near) for r in first_near(prints).collect()}
    assert rows == {1: (1, [0b0100_0001]), 2: (2, [0b0100_0001]), 3: (1, [0b0011, 0b1100_0000]), 4: (1, None)}


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(table).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
    assert connected_components(table.limit(0)).count() == 0


def test_document_fingerprints_follow_the_words(spark):
    text = " ".join(f"word{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, text.replace(" ", "\n")), (3, None), (4, "")], "doc_id long, text string")
    rows = {r.doc_id: (r.fingerprint, r.near_id) for r in first_near(fingerprints(docs)).collect()}
    assert rows[1] == (rows[2][0], 1) and rows[2][1] == 1 and rows[3] == rows[4] == (0, 3)


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    rows = [(i, "abcd"[i % 4] if i % 9 else None, "word " * (20 + i % 50)) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (5000, "d", None)], "doc_id long, source string, text string")
    mix = mix_sources(docs).join(docs, "doc_id").toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all() and len(mix) == 2001
    per = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert np.allclose(per["taken"], per["target"], rtol=0.03)
    words = mixed_documents(docs).select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == mix["taken"].sum()


def test_tiny_sources_give_their_whole_target(spark):
    rows = [(i, f"page{i // 2:02}", "word " * (8 + 4 * (i % 2))) for i in range(80)]
    rows += [(1000 + i, "site", "word " * 100) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    per = mix[mix["source"] != "site"].groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert len(per) == 40 and (per["taken"] == per["target"].round()).all() and (per["taken"] == 60).all()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    few = mix_sources(docs.where("doc_id < 6")).toPandas().groupby("target")["taken"].sum()
    assert few.to_dict() == {37.5: 38, 15.0: 15, 7.5: 8}


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold control strings and escapes.
    turns = [(1, 1, "assistant", "<|end|> \\| \\"), (1, 0, "user", "<|turn|>a<|text|>\n"), (2, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = format_chats(rows.withColumn("parts", text_part(F.col("text"))))
    read = {r[0]: ([tuple(t) for t in r[1]], r[2]) for r in chats.select(
        "conv_id", read_turns(formatted_text(F.col("segments"))), trained_text(F.col("segments"))).collect()}
    assert read == {1: ([("user", turns[1][3]), ("assistant", turns[0][3])], turns[0][3]), 2: ([("", "")], "")}


def test_nearest_vectors_recall_copies_and_odd_rows(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=16)]) for i in range(3000)]
    vectors += [(4000 + i, vectors[0][1]) for i in range(50)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [])]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 100 = 0"), count=10, shard_rows=1000).toPandas()
    ids, rows = np.array([v[0] for v in vectors]), np.array([v[1] for v in vectors])
    hits = []
    for query, near in found.groupby("query_id"):
        scores = rows @ rows[ids == query][0]
        exact = [ids[k] for k in np.lexsort((ids, -scores)) if ids[k] != query][:10]
        hits.append(len(set(near["vec_id"]) & set(exact)) / 10)
        assert sorted(near["rank"]) == list(range(1, 11))
    assert len(hits) == 31 and np.mean(hits) > 0.9
