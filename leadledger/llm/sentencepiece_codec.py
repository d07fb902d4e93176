"""Encoding and decoding texts with merge-type SentencePiece vocabularies.

The encoder keeps an agenda of adjacent symbol pairs whose joined text is in the
vocabulary, ordered by score and then by place. It takes the best pair, joins it, and
puts the two new neighbouring pairs on the agenda, until none is left.

No vocabulary item holds a space after another character, so no merge crosses the start
of a word. Texts are cut there; each distinct segment runs through its agenda once per
worker while it stays in a bounded cache, and every segment that enters the cache is
checked against the sentencepiece library.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from leadledger.llm.tables import text_groups

#: The mark that stands for a space inside vocabulary items.
SPACE_MARK = "▁"
#: A segment without the mark that it starts with.
_SEGMENT = re.compile(f"{SPACE_MARK}({SPACE_MARK}*[^{SPACE_MARK}]*)")
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6


class Encoded(NamedTuple):
    """An encoded text: its ids joined by commas, their number, and the text they decode to."""

    ids: str
    n_tokens: int
    decoded: str


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialized SentencePiece model."""

    def __init__(self, model: bytes, cache_size: int = 40_000):
        spec = model_format.ModelProto.FromString(model)
        trainer, rules = spec.trainer_spec, spec.normalizer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or trainer.treat_whitespace_as_suffix
                or any(p.type == _USER_DEFINED for p in spec.pieces)):
            raise ValueError("expected a merge-type model with byte fallback and plain normalisation")
        self._ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self._scores = {p.piece: -p.score for p in spec.pieces if p.type == _NORMAL}
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self._byte_of = {i: b for b, i in self._bytes.items()}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self._ids):
            raise ValueError("a vocabulary item holds a space after other characters")
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._cache_size = cache_size
        self._names = [str(i) for i in range(len(spec.pieces))]
        self._surfaces = [p.piece.replace(SPACE_MARK, " ") for p in spec.pieces]
        # Segments (without their first mark) and their ids; older ones; those that decode to another text.
        self._recent: dict[str, str] = {}
        self._older: dict[str, str] = {}
        self._altered: dict[str, str] = {}
        self._compile_pairs()
        self.disagreements = 0

    def merge(self, text: str) -> list[int]:
        """Ids of ``text`` (spaces written as marks) by the score-ordered agenda."""
        symbols: list[str | None] = list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        scores = self._scores
        agenda = [(scores[pair], i, pair) for i, pair in enumerate(map("".join, zip(text, text[1:])))
                  if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, joined = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != joined:
                continue  # one of the two has been joined to another neighbour meanwhile
            symbols[i], symbols[j] = joined, None
            after[i] = j = after[j]
            if j < n:
                before[j] = i
                if (pair := joined + symbols[j]) in scores:
                    heapq.heappush(agenda, (scores[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + joined) in scores:
                heapq.heappush(agenda, (scores[pair], h, pair))
        ids: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                known = self._ids.get(symbol)
                ids += [known] if known is not None else [self._bytes[b] for b in symbol.encode()]
        return ids

    def merge_all(self, texts: list[str]) -> list[list[int]]:
        """:meth:`merge` for many short texts at once: row by row, each takes its agenda's best pair."""
        lengths = np.array([len(t) for t in texts])
        out: list[list[int]] = [[]] * len(texts)
        for low, high in ((0, 6), (6, 10), (10, 16), (16, 32)):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            if rows.size:
                for row, ids in zip(rows.tolist(), self._merge_rows([texts[i] for i in rows], high)):
                    out[row] = ids
        for i in np.flatnonzero(lengths > 32).tolist():
            out[i] = self.merge(texts[i])
        return out

    def _merge_rows(self, texts: list[str], width: int) -> list[list[int]]:
        """Symbols are kept as ranks by score, so the smallest joined symbol is the best pair."""
        none = len(self._ranked)  # no symbol or no pair; one more is a character outside the vocabulary
        chars = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le"), np.uint32)
        symbols = np.full((len(texts), width + 1), none, np.int32)
        symbols[:, :-1] = self._char_ranks[chars].reshape(-1, width)
        symbols[:, :-1][np.arange(width) >= np.array([[len(t)] for t in texts])] = none
        joined = self._join(symbols[:, :-1], symbols[:, 1:])
        live = np.arange(len(texts))
        done = symbols.copy()
        while live.size:
            at = joined.argmin(axis=1)
            rows = np.arange(len(live))
            best = joined[rows, at]
            keep = best != none
            if not keep.all():
                done[live[~keep]] = symbols[~keep]
                live, symbols, joined, at, best = (x[keep] for x in (live, symbols, joined, at, best))
                rows = np.arange(len(live))
            after = np.arange(width) > at[:, None]
            np.copyto(symbols[:, :-1], symbols[:, 1:].copy(), where=after)
            np.copyto(joined[:, :-1], joined[:, 1:].copy(), where=after[:, :-1])
            symbols[rows, at] = best
            joined[rows, at] = self._join(best, symbols[rows, at + 1])
            inner = np.flatnonzero(at)
            left = at[inner] - 1
            joined[inner, left] = self._join(symbols[inner, left], best[inner])
        filled = done != none
        flat = self._ranked_ids[done[filled]].tolist()
        ends = np.cumsum(filled.sum(axis=1)).tolist()
        found = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero((done > none).any(axis=1)).tolist():
            found[i] = self._with_bytes(texts[i], found[i])
        return found

    def _with_bytes(self, text: str, ids: list[int]) -> list[int]:
        """``ids`` with each character outside the vocabulary (-1) written as its bytes."""
        out, at = [], 0
        for i in ids:
            if i < 0:
                out += [self._bytes[b] for b in text[at].encode()]
                at += 1
            else:
                out.append(i)
                at += len(self._surfaces[i])
        return out

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbols that neighbours make when joined."""
        keys = left.astype(np.int64) * (len(self._ranked) + 2) + right
        at = np.searchsorted(self._pair_keys, keys)
        return np.where(self._pair_keys[at] == keys, self._pair_ranks[at], len(self._ranked))

    def _compile_pairs(self) -> None:
        """Tables for :meth:`_merge_rows`: items in order of score, and what two items make."""
        ranked = sorted(self._ids, key=self._scores.__getitem__)
        rank = {piece: r for r, piece in enumerate(ranked)}
        n = len(ranked)
        self._ranked = ranked
        self._ranked_ids = np.array([*(self._ids[piece] for piece in ranked), -1, -1], np.int64)
        pairs = sorted((rank[piece[:k]] * (n + 2) + rank[piece[k:]], r)
                       for piece, r in rank.items() for k in range(1, len(piece))
                       if piece[:k] in rank and piece[k:] in rank)
        keys, made = np.array([*pairs, ((n + 2) ** 2, n)], np.int64).T
        self._pair_keys, self._pair_ranks = keys.copy(), made.astype(np.int32)
        self._char_ranks = np.full(0x110000, n + 1, np.int32)
        for piece, r in rank.items():
            if len(piece) == 1:
                self._char_ranks[ord(piece)] = r

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids`` with a leading space mark kept as a space; bad bytes become U+FFFD."""
        if self._byte_of.keys().isdisjoint(ids):
            return "".join([self._surfaces[i] for i in ids])
        out, pending = [], bytearray()
        for i in ids:
            if i in self._byte_of:
                pending.append(self._byte_of[i])
            else:
                out += [pending.decode(errors="replace"), self._surfaces[i]]
                pending.clear()
        return "".join([*out, pending.decode(errors="replace")])

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments, compare them with the library (its ids would stand) and keep them."""
        encoded = self.merge_all([SPACE_MARK + s for s in segments])
        # The library puts the mark in front by itself, except for an empty text.
        for i, ids in enumerate(self._library.encode(segments, num_threads=1)):
            if encoded[i] != ids and segments[i]:
                self.disagreements += 1
                encoded[i] = ids
        names = self._names
        for segment, ids in zip(segments, encoded):
            self._recent[segment] = ",".join([names[i] for i in ids])
            decoded = self.decode(ids)[1:]
            if decoded != segment:
                self._altered[segment] = decoded

    def encode_all(self, texts: list[str]) -> list[Encoded]:
        """Each whole text encoded, with the text that its ids decode to."""
        recent, older = self._recent, self._older
        split = []
        for text in texts:
            if "  " in text or SPACE_MARK in text or text[:1] == " ":
                split.append(_SEGMENT.findall(SPACE_MARK + text.replace(" ", SPACE_MARK)))
            else:
                split.append(text.split(" ") if text else [])
        fresh = []
        for segment in {s for segments in split for s in segments if s not in recent}:
            if segment in older:
                recent[segment] = older[segment]
            else:
                fresh.append(segment)
        if fresh:
            self._learn(fresh)
        out = []
        altered = self._altered
        for segments in split:
            ids = ",".join([recent[s] for s in segments])
            if altered and not altered.keys().isdisjoint(segments):
                segments = [altered.get(s, s) for s in segments]
            out.append(Encoded(ids, ids.count(",") + 1 if ids else 0, " ".join(segments)))
        if len(recent) > self._cache_size:
            # What this generation has used stays reachable for one more.
            self._older, self._recent = recent, {}
            self._altered = {s: d for s, d in altered.items() if s in recent}
        return out


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """The codec of a Python worker, kept from task to task."""
    return PieceCodec(model)


ENCODED = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string()), ("n_corrected", pa.int64())])


def piece_ids(text: Column, model: bytes) -> Column:
    """Column: the token ids of ``text`` (null: none) as an array of integers."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for batch in batches:
            sizes, ids = [0], [np.zeros(0, np.int32)]
            for texts in text_groups(batch):
                found = codec.encode_all(texts)
                sizes += [s.n_tokens for s in found]
                if joined := ",".join([s.ids for s in found if s.ids]):
                    ids.append(np.fromstring(joined, np.int32, sep=","))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                           pa.array(np.concatenate(ids), pa.int32()))

    return encoded(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """Column: the text that an array of token ids decodes to."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for batch in batches:
            texts = [codec.decode(i or []) for i in batch.to_pylist()]
            yield pa.array([t.removeprefix(" ") for t in texts], pa.string())

    return decoded(ids)


def encode_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text; return token counts and digests of both results.

    ``ids_sha256`` is the digest of the decimal ids joined by commas, ``decoded_sha256`` that
    of the decoded text, ``n_corrected`` the segments of the row's batch in which the library
    disagreed and its ids were taken. One row per input row, repeated rows included; a null
    text counts as empty; an empty table gives an empty one; other columns are not read.
    """

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_corrected bigint")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for batch in batches:
            rows = []
            for texts in text_groups(batch):
                before = codec.disagreements
                for s in codec.encode_all(texts):
                    rows.append({"n_tokens": s.n_tokens,
                                 "ids_sha256": hashlib.sha256(s.ids.encode()).hexdigest(),
                                 "decoded_sha256": hashlib.sha256(s.decoded.encode()).hexdigest(),
                                 "n_corrected": codec.disagreements - before})
            yield pa.array(rows, ENCODED)

    return docs.select(F.col(id_col), digests(F.col(text_col)).alias("_encoded")).select(
        id_col, "_encoded.*")
