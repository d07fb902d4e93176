"""Attachments in chats, digests, and document fingerprints against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from leadledger.llm.chat_format import PART, chat_digests, format_chats, formatted_text, text_part
from leadledger.llm.document_fingerprints import MAX_WEIGHT, fingerprints, likeness


def test_attachments_become_placeholders_with_token_counts(spark):
    # Made-up turns with parts of every type, one of them unknown, and nulls.
    rows = [(1, 0, "user", [("text", "see |", None, None), ("image", None, "a.png", 2.0), ("text", "and", None, None),
                            ("document", "ignored", "b.pdf", 1.5), ("audio", None, None, None), ("video", "x", "c", 1.0)]),
            (1, 1, "assistant", [("text", "ok", None, None), None]), (2, 0, None, None)]
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>")
    found = {r.conv_id: r for r in format_chats(table).withColumn("whole", formatted_text(F.col("segments"))).collect()}
    assert found[1].whole == ("<|turn|>user<|text|>see \\|<|image|>and<|document|><|audio|>x<|end|>"
                              "<|turn|>assistant<|text|>ok<|end|>")
    assert [tuple(a) for a in found[1].attachments] == [
        ("image", "a.png", 512), ("document", "b.pdf", 1152), ("audio", None, 25)]
    assert found[1].attachment_tokens == 1689 and found[2].attachments == []


def test_chat_digests_equal_plain_ones(spark):
    # Made-up turns that hold control strings.
    turns = [("user", "a|b\\"), ("assistant", "<|end|>"), ("user", ""), ("assistant", "two\nlines")]
    table = spark.createDataFrame([(5, i, *turn) for i, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    row = chat_digests(format_chats(table.withColumn("parts", text_part(F.col("text"))))).first()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert row.n_turns == 4 and row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
    assert row.loss_sha256 == digest("<|end|>two\nlines") and row.loss_chars == 16


def test_fingerprint_bits_are_weighted_votes_of_word_pairs(spark):
    draw = random.Random(11)
    texts = [" ".join(draw.choices(["a", "of", "walked", "extraordinarily", "unbelievable", "it"], k=draw.randint(1, 60)))
             for _ in range(30)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    pairs = [Counter(zip(t.split(), [*t.split()[1:], None])) for t in texts]
    terms = spark.createDataFrame(sorted({(a, b) for c in pairs for a, b in c}, key=str), "a string, b string")
    hashed = {(r.a, r.b): r.h % (1 << 64) for r in terms.select("a", "b", F.xxhash64("a", "b").alias("h")).collect()}
    for row in fingerprints(docs).collect():
        weights = {pair: count * min(MAX_WEIGHT, len(pair[0]) + len(pair[1] or "")) for pair, count in pairs[row.doc_id].items()}
        votes = [sum(w for pair, w in weights.items() if hashed[pair] >> bit & 1) for bit in range(64)]
        expected = sum(1 << bit for bit in range(64) if 2 * votes[bit] > sum(weights.values()))
        assert row.fingerprint % (1 << 64) == expected
    near = spark.createDataFrame([(0b1011, 0b0001)], "a long, b long").select(likeness(F.col("a"), F.col("b")))
    assert near.first()[0] == 1 - 2 / 64
