"""Finding secrets in texts: by strict patterns, and by how random a string looks.

Strict patterns find values assigned to names like ``password``, access keys and long hexadecimal
numbers. Other long strings of key characters are judged by two Markov models over characters: one
learns from strings known to be random, the other from the ordinary words and identifiers
of the corpus. A string counts as a secret if the first explains it much better than the second.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import text_groups

#: Kinds of spans in the order of results; the first three come from strict patterns.
KINDS = ("assign", "access", "hex", "random")
STRICT = 3
ASSIGN, ACCESS, HEX, RANDOM = range(4)

# On lower-cased text.
_ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([a-z0-9+/_.=-]++)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]++")
_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX = 12, 18, 16

#: What keys consist of; shorter strings of these are ordinary words.
_LETTERS = string.ascii_letters + string.digits
KEY_CHARACTERS = _LETTERS + "+/_-"
LEAST_KEY = 16
# Letters and digits have codes; all other characters, also those that join words, are 0.
_SIZE = len(_LETTERS) + 1
_CODES = np.zeros(256, np.uint8)
_CODES[list(_LETTERS.encode())] = np.arange(1, _SIZE)


def _members(characters: str) -> bytes:
    return bytes(b in characters.encode() for b in range(256))


_IS_KEY, _IS_HEX = _members(KEY_CHARACTERS), _members("0123456789abcdef")
SPANS = "array<struct<kind: int, start: int, end: int>>"
Span = tuple[int, int, int]


def _flat(text: str) -> bytes:
    """``text`` with one byte for each code point; what is not ASCII becomes a question mark."""
    return text.encode("ascii", "replace")


def _long_runs(flat: bytes, members: bytes, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches of ``members`` with at least ``least`` characters."""
    marks, enough = flat.translate(members), b"\1" * least
    at = marks.find(enough)
    while at >= 0:
        end = marks.find(b"\0", at + least)
        end = len(marks) if end < 0 else end
        yield at, end
        at = marks.find(enough, end)


def strict_spans(flat: bytes) -> list[Span]:
    """Kind, start and end (exclusive) of the strict patterns' matches, by start and then kind."""
    found = [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(flat.lower()) if len(m[1]) >= _LEAST_VALUE]
    found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(flat) if len(m[0]) >= _LEAST_ACCESS]
    found += [(HEX, *run) for run in _long_runs(flat, _IS_HEX, _LEAST_HEX)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def candidates(flat: bytes, strict: list[Span]) -> list[tuple[int, int]]:
    """Long strings of key characters outside the ``strict`` spans."""
    if strict:
        rest = bytearray(flat)
        for _, start, end in strict:
            rest[start:end] = bytes(end - start)
        flat = bytes(rest)
    return list(_long_runs(flat, _IS_KEY, LEAST_KEY))


def random_strings(count: int = 3000, seed: int = 3) -> list[str]:
    """Made-up keys: random strings of the alphabets and lengths that generated secrets have."""
    draw = random.Random(seed)
    alphabets = (KEY_CHARACTERS, _LETTERS, string.ascii_uppercase + string.digits,
                 string.ascii_lowercase + string.digits, string.hexdigits[:16])
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=draw.randint(16, 64))) for i in range(count)]


def transition_counts(data: bytes) -> np.ndarray:
    """How often each letter or digit follows each other character, as a flat table."""
    codes = _CODES[np.frombuffer(data, np.uint8)].astype(np.int32)
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def _log_model(counts: np.ndarray, weight: float = 20.0) -> np.ndarray:
    """Log-probabilities of the next letter or digit, given the character before.

    Rare characters before lean on how frequent the next one is overall, with ``weight`` imagined cases.
    """
    counts = counts.reshape(_SIZE, _SIZE)[:, 1:].astype(float)
    overall = (counts.sum(axis=0) + 1) / (counts.sum() + _SIZE - 1)
    return np.log((counts + weight * overall) / (counts.sum(axis=1, keepdims=True) + weight))


def likelihood_ratios(random_counts: np.ndarray, ordinary_counts: np.ndarray) -> np.ndarray:
    """Evidence for randomness of each step from one character to the next, in nats.

    The digits of a number are none: dates and sizes look as random as keys do.
    """
    table = np.zeros((_SIZE, _SIZE))
    table[:, 1:] = _log_model(random_counts) - _log_model(ordinary_counts)
    digits = _CODES[list(string.digits.encode())]
    table[np.ix_([0, *digits], digits)] = 0
    return table


def randomness(values: Sequence[bytes], ratios: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each string of key characters: random against ordinary."""
    if not values:
        return np.zeros(0)
    codes = _CODES[np.frombuffer(b" " + b" ".join(values) + b" ", np.uint8)]
    starts = np.cumsum([0, *(len(v) + 1 for v in values[:-1])])
    return np.add.reduceat(ratios[codes[:-1], codes[1:]], starts)


def ordinary_transitions(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """:func:`transition_counts` over all words and short identifiers of the corpus.

    Strings long enough to be keys are left out. As identifiers write words in capitals or join them
    by capitals, the words are counted in these forms too. Each task sends one table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE * _SIZE, np.int64)
        for batch in batches:
            for group in text_groups(batch.column(0)):
                data = bytearray(b" " + b" ".join(map(_flat, group)) + b" ")
                for start, end in list(_long_runs(bytes(data), _IS_KEY, LEAST_KEY)):
                    data[start:end] = b" " * (end - start)
                words = bytes(data)
                for form in (words, words.upper(), words.title().replace(b" ", b"")):
                    total += transition_counts(form)
        steps = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(total[steps])], ["step", "times"])

    counts = np.zeros(_SIZE * _SIZE, np.int64)
    counted = docs.select(text_col).mapInArrow(count, "step bigint, times bigint")
    for step, times in counted.groupBy("step").agg(F.sum("times")).collect():
        counts[step] = times
    return counts


def find_spans(texts: list[str], ratios: np.ndarray, least: float) -> list[list[Span]]:
    """All secrets of each text, by start and then kind."""
    found, places, values = [], [], []
    for k, text in enumerate(texts):
        flat = _flat(text)
        found.append(strict_spans(flat))
        for start, end in candidates(flat, found[k]):
            places.append((k, start, end))
            values.append(flat[start:end])
    for (k, start, end), score in zip(places, randomness(values, ratios)):
        if score >= least:
            found[k].append((RANDOM, start, end))
    return [sorted(spans, key=lambda s: (s[1], s[0])) for spans in found]


def secret_spans(text: Column, ratios: np.ndarray, least: float) -> Column:
    """Column: :func:`find_spans` of ``text`` (null: none)."""

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "start", "end")
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in names]))
        for batch in batches:
            yield pa.array([[dict(zip(names, span)) for span in spans] for texts in text_groups(batch)
                            for spans in find_spans(texts, ratios, least)], kind)

    return found(text)


def find_secrets(docs: DataFrame, known: Sequence[str] | None = None, least: float = 20.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end) of the secrets in every whole text.

    ``known`` are samples of secrets for the model of random strings, by default made-up ones; the
    model of ordinary strings learns from all of ``docs``. A long string is a secret if the evidence
    for it reaches ``least`` nats. Offsets are code points, the end exclusive; spans are in order
    of start and kind. Strict spans always stay, and others lie outside them. Null and empty texts
    have none; repeated rows stay; an empty table gives an empty one; other columns are not read.
    """
    samples = b" " + b" ".join(_flat(s) for s in (random_strings() if known is None else known)) + b" "
    ratios = likelihood_ratios(transition_counts(samples), ordinary_transitions(docs, text_col))
    return docs.select(F.col(id_col), secret_spans(F.col(text_col), ratios, least).alias("spans"))


def secret_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and texts of the spans that :func:`find_secrets` returns."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        id_col, *[count(i).alias(f"n_{KINDS[i]}") for i in range(STRICT)],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < STRICT)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"), count(RANDOM).alias("n_random"))
