"""Periodic runs of words against a search over all periods."""

from __future__ import annotations

import random

from leadledger.llm.word_runs import find_runs, run_digests, runs_of_texts


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def _text(draw: random.Random) -> str:
    """Made-up words with repeated stretches of many periods."""
    alphabet, words = "abcdefghijklmnop"[:draw.choice([1, 2, 3, 16])], []
    for _ in range(draw.randint(0, 8)):
        part = draw.choices(alphabet, k=draw.randint(1, draw.choice([4, 20, 70])))
        words += (part * 7)[:draw.randint(1, 6 * len(part))]
        if draw.random() < 0.3:
            words += words[-draw.randint(1, 40):]
    return " ".join(words)


def test_runs_equal_the_plain_search():
    draw = random.Random(12)
    for _ in range(300):
        texts = [_text(draw) for _ in range(5)]
        runs, collapsed = runs_of_texts(texts)
        for text, found, short in zip(texts, runs, collapsed):
            words = text.split()
            expected = _plain_runs(words)
            assert [tuple(r) for r in found.tolist()] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert short.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_regular_texts():
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 200_000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    (runs, none), (short, _) = runs_of_texts(["the same old line " * 100_000, fibonacci[-1]])
    assert runs.tolist() == [[0, 400_000, 4]] and short == b"the same old line" and len(none) == 0
    root = [f"w{i}" for i in range(30_000)]
    (runs,), _ = runs_of_texts([" ".join(["x", *root * 4, "y"])])
    assert runs.tolist() == [[1, 120_000, 30_000]]


def test_runs_of_a_table(spark):
    rows = [(1, "a b a b\ta b a b c", 0), (2, None, 0), (3, " ", 0), (3, " ", 0), (4, "one two three", 0),
            (5, "x x x x x x y z y z y z y z y", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = find_runs(docs)
    rows = sorted((r.doc_id, [tuple(run) for run in r.runs], r.text) for r in found.collect())
    assert rows == [(1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""), (3, [], ""), (4, [], "one two three"),
                    (5, [(0, 6, 1), (6, 9, 2)], "x y z")]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(found).collect()}
    assert best[5] == (2, 0, 6, 1, 6000) and best[2] == (0, None, None, None, None)
    assert find_runs(docs.limit(0)).count() == 0
