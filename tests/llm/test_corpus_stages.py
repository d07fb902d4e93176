"""The stages of a corpus pipeline on rows with null and repeated ids, and clashing column names."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from leadledger.llm.quality_classifier import keep_good_documents
from leadledger.llm.simhash_dedup import drop_near_duplicates
from leadledger.llm.source_mix import mix_sources, mixed_documents, schedule_slots


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: two groups of copies, and texts of their own that share an id with a copy or have none.
    rows = [(1, "the same words in every copy", 0), (2, "the same words in every copy", 1), (2, "a text of its own", 2),
            (None, "the same words in every copy", 3), (None, "without any name", 4), (None, "without any name", 5),
            (7, None, 6), (8, "", 7), (9, "nobody else says this", 8), (9, "nobody else says this", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    kept = sorted((r.fingerprint for r in drop_near_duplicates(docs).collect()))
    assert kept[:2] == [0, 2] and len(set(kept) & {4, 5}) == 1 and 6 in kept and len(set(kept) & {8, 9}) == 1
    assert len(kept) == 5
    assert drop_near_duplicates(docs.limit(0)).columns == docs.columns


def test_every_stretch_of_the_mix_has_the_wanted_shares(spark):
    rows = [(None if i % 7 == 0 else i // 2, f"w{i} " * (5 + i % 40), "abc"[i % 3], 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size int")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = mixed.toPandas()
    words = found["text"].str.split().str.len()
    sizes = mix_sources(docs).toPandas()
    assert len(sizes) == len(rows) and words.sum() == sizes["taken"].sum()
    targets = sizes.groupby("target")["taken"].sum()
    assert (targets == targets.index.to_series().round()).all()
    shares = np.array([words[found["source"] == s].sum() for s in "abc"]) / words.sum()
    for part in np.array_split(np.arange(len(found)), 8):
        here = [words.iloc[part][found["source"].iloc[part] == s].sum() for s in "abc"]
        assert np.allclose(np.array(here) / sum(here), shares, atol=0.03)
    # Every text appears as often as its words are taken; cut ones hold their first words.
    taken = Counter()
    for text in found["text"]:
        taken[text.split()[0]] += len(text.split())
    assert all(taken[f"w{i}"] <= 3 * (5 + i % 40) for i in range(6000))


def test_slots_follow_the_golden_ratio(spark):
    words = {1: 500, 2: 300, 3: 200}
    streams = spark.createDataFrame([*words.items()], "stream long, words long")
    slots = sorted((r.slot, r.stream, r["rank"]) for r in schedule_slots(streams, 1000).collect())
    assert [s[0] for s in slots] == list(range(1000))
    seen = Counter()
    for slot, stream, rank in slots:
        assert rank == seen[stream]
        seen[stream] += 1
        assert all(abs(seen[s] - (slot + 1) * w / 1000) < 3 for s, w in words.items())


def test_good_documents_stay_with_all_their_columns(spark):
    draw = random.Random(5)
    words = ["river", "market", "they", "walked", "along", "the", "old", "and", "found", "a", "quiet", "place", "to", "rest"]
    rows = [(i, " ".join(draw.choices(words, k=60)).capitalize() + ".", "x") for i in range(80)]
    rows += [(100 + i, "### $$$ @@@ " * 30, "x") for i in range(20)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(80))
    assert not {r.doc_id for r in kept.collect()} & set(range(100, 120))
