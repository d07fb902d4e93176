"""A quality classifier that is trained without labelled documents.

Simple heuristics vote on each document. Expectation maximisation over the vote patterns of all
documents estimates how reliable each heuristic is, which gives every pattern a probability of
junk. A linear scorer over hashed word features learns these probabilities from a sample, and
scores every document.
"""

from __future__ import annotations

import functools
import operator
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import settle, text_groups, text_pieces
from leadledger.llm.weak_labels import estimate_labels, fit_logistic, parse_votes

#: Size of the hashed feature space.
DIMENSIONS = 512
_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
_PLAIN = (string.ascii_letters + string.digits + string.whitespace + ".,;:!?'\"()-").encode()
_ASCII = bytes(range(128))

#: Shares that heuristics measure: below the first number a document looks fine, above the second like junk.
LIMITS = {
    "odd symbols": (0.01, 0.05),
    "capital letters": (0.2, 0.6),
    "repeated words": (0.03, 0.15),
    "words without letters": (0.05, 0.2),
    "no short words": (0.75, 0.95),
    "words said before": (0.8, 0.86),
}


#: Words that are searched for repetition together: the share of repeated words grows with their number.
WINDOW = 10_000


def _uncased(word: str) -> bool:
    """Whether ``word`` has letters, and all are of scripts without capital and small ones."""
    return (not word.isascii() and word.lower() == word.upper() and not word.islower()
            and any(map(str.isalpha, word)))


def _measures(text: str) -> tuple[list[float | None], Counter]:
    """The shares of :data:`LIMITS` and the word features of a whole text.

    A share is None where it says nothing: short words are told by their small letters, which
    texts in scripts without case don't have, and capitals are counted among the letters A to Z,
    which may be no more than some abbreviations in texts of other scripts.
    """
    symbols = upper = letters = chars = words = repeats = bare = long = uncased = foreign = 0
    features: Counter = Counter()
    last, distinct, seen, said = None, set(), 0, 0
    for piece in text_pieces(text):
        data = piece.encode()
        chars += len(data)
        odd = data.translate(None, _PLAIN)
        beyond = len(odd.translate(None, _ASCII))
        foreign += beyond
        symbols += len(odd) - beyond
        upper += len(data) - len(data.translate(None, _UPPER))
        letters += len(data) - len(data.translate(None, _LETTERS))
        found = piece.split()
        if not found:
            continue
        words += len(found)
        same = sum(map(operator.eq, found, found[1:])) + (found[0] == last)
        last = found[-1]
        at = 0
        while at < len(found):
            part = found[at:at + WINDOW - seen]
            distinct.update(part)
            at, seen = at + len(part), seen + len(part)
            if seen == WINDOW:
                said += seen - len(distinct)
                distinct, seen = set(), 0
        repeats += same
        ends = Counter([w[-2:] for w in found])
        features.update(ends)
        features["<same>"] += same
        long += len(found) - sum([len(w) <= 3 and w.islower() for w in found])
        if not piece.isascii():
            uncased += sum(map(_uncased, found))
        bare += sum(n for end, n in ends.items() if len(end) == 1 and not end.isalnum())
    n = max(words, 1)
    said += seen - len(distinct)
    cased = words - uncased
    return [symbols / max(chars, 1), upper / max(letters, 1) if foreign <= letters else None, repeats / n, bare / n,
            # A few long words alone say little, and so do those among words without case.
            (long - uncased) / (cased + 3) if 2 * uncased < n else None,
            said / n], features


def votes_on(text: str) -> str:
    """Each heuristic's vote: 1 junk, 0 fine, - no opinion. A text without words is junk to all."""
    shares, features = _measures(text)
    if not features:
        return "1" * len(LIMITS)
    return "".join("-" if share is None else "0" if share <= low else "1" if share >= high else "-"
                   for share, (low, high) in zip(shares, LIMITS.values()))


@functools.lru_cache(maxsize=1 << 16)
def _slot(feature: str) -> int:
    return zlib.crc32(feature.encode()) % (DIMENSIONS - 1)


def hashed_features(text: str) -> np.ndarray:
    """Roots of the shares of word features, hashed; the last place is 1 for every text."""
    _, features = _measures(text)
    row = np.zeros(DIMENSIONS, np.float32)
    for feature, count in features.items():
        row[_slot(feature)] += count
    row = np.sqrt(row / max(features.total(), 1))
    row[-1] = 1
    return row


def _per_text(function, kind: str, arrow: pa.DataType):
    @F.arrow_udf(kind)
    def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([function(t) for texts in text_groups(batch) for t in texts], arrow)

    return applied


def label_patterns(counts: dict[str, int]) -> dict[str, float]:
    """Probability of junk for each vote pattern, given how many documents have it.

    Each heuristic knows one sort of junk, so the estimate starts from one alarm being enough,
    and from hardly any junk without alarm.
    """
    votes = parse_votes(list(counts))
    start = np.where((votes == 1).any(axis=1), 0.9, 0.001)
    return dict(zip(counts, estimate_labels(votes, np.array([*counts.values()], float), start)))


def junk_scorer(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 10_000) -> np.ndarray:
    """Weights of the linear scorer for these documents.

    Votes of all documents are counted; only the count of each pattern reaches the driver (at
    most 3 ^ heuristics). The scorer is fitted on about ``sample_rows`` documents, chosen by a hash of
    their ids, whatever the number of documents.
    """
    votes = _per_text(votes_on, "string", pa.string())
    counts = settle(docs.select(votes(F.col(text_col)).alias("votes")).groupBy("votes").count())
    patterns = counts.orderBy("votes").collect()
    if not patterns:
        return np.zeros(DIMENSIONS, np.float32)
    label_of = label_patterns({p[0]: p[1] for p in patterns})
    buckets = 1 << 20
    part = max(1, min(buckets, buckets * sample_rows // sum(p[1] for p in patterns)))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(buckets)) < part).limit(2 * sample_rows)
    features = _per_text(lambda t: hashed_features(t).tobytes(), "binary", pa.binary())
    sample = chosen.select(votes(F.col(text_col)).alias("votes"), features(F.col(text_col)).alias("row")).collect()
    if not sample:
        return np.zeros(DIMENSIONS, np.float32)
    rows = np.frombuffer(b"".join(bytes(r["row"]) for r in sample), np.float32).reshape(-1, DIMENSIONS)
    return fit_logistic(rows, np.array([label_of[r["votes"]] for r in sample]), np.ones(len(rows)), rate=8.0)


def junk_score(text: Column, weights: np.ndarray) -> Column:
    """Column: probability of junk by the linear scorer (null texts: as empty ones, which is 1)."""

    def score(value: str) -> float:
        if not value or value.isspace():
            return 1.0
        return float(1 / (1 + np.exp(-float(hashed_features(value) @ weights))))

    return _per_text(score, "double", pa.float64())(text)


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = 0.5, sample_rows: int = 10_000) -> DataFrame:
    """``id_col``, ``junk_score`` (0 to 1) and ``keep`` (score below ``threshold``) of every document.

    Null, empty and blank texts score 1. Repeated rows stay; an empty table gives an empty one;
    other columns are not read.
    """
    weights = junk_scorer(docs, id_col, text_col, sample_rows)
    return docs.select(F.col(id_col), junk_score(F.col(text_col), weights).alias("junk_score")).select(
        "*", (F.col("junk_score") < threshold).alias("keep"))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    return docs.where(junk_score(F.col(text_col), junk_scorer(docs, id_col, text_col)) < threshold)
