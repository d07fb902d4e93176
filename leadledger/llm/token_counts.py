"""Counting the tokens of whole texts with compiled finite-state transducers.

A byte-level merge tokenizer with a word-end mark is compiled from its JSON
definition into two deterministic transducers:

* :class:`WordScanner` reads characters and marks where pre-tokens start. It has
  six states, so a chunk of text is a map from its start state to its end
  state. All chunks are mapped at once, a parallel prefix scan composes the maps,
  and every chunk is then read again from its true start state.
* :class:`MergeTransducer` reads one pre-token and annotates each transition
  with the tokens it adds. Its states are built as texts need them: a state keeps,
  for each place where a later token may still begin, the token that ends there.

Nothing is counted by running merges over the text, and texts of any length
use memory in proportion to their longest word.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import text_groups, text_pieces

#: The split rule that :class:`WordScanner` implements, as tokenizer files state it.
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Character classes: white space, letters (those of contractions apart), numbers, others.
SPACE, LETTER, NUMBER, OTHER, APOSTROPHE, STMD, RV, EL, EE = range(9)
_CLASSES = 9
# States: between words; in a letter run; in a run of others; after an apostrophe that
# starts a word; after that and "r" or "v"; after that and "l".
BETWEEN, LETTERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_EL = range(6)
_STATES = 6
# Outputs: a word starts here; a word started one character ago.
HERE, BEFORE = 1, 2


def _scan_step(state: int, kind: int) -> tuple[int, int]:
    """Next state and output of the scanner for one character."""
    letter = kind in (LETTER, STMD, RV, EL, EE)
    if state == QUOTE:
        if kind == STMD:
            return BETWEEN, 0
        if kind == RV:
            return QUOTE_RV, 0
        if kind == EL:
            return QUOTE_EL, 0
        state = OTHERS
    elif (state, kind) in ((QUOTE_RV, EE), (QUOTE_EL, EL)):
        return BETWEEN, 0
    elif state in (QUOTE_RV, QUOTE_EL):
        # No contraction after all: the letter after the apostrophe starts a word.
        after, out = _scan_step(LETTERS, kind)
        return after, out | BEFORE
    if letter:
        return LETTERS, 0 if state == LETTERS else HERE
    if kind == NUMBER:
        return BETWEEN, HERE
    if kind == SPACE:
        return BETWEEN, 0
    if state == OTHERS:
        return OTHERS, 0
    return (QUOTE if kind == APOSTROPHE else OTHERS), HERE


class WordScanner:
    """Finds the pre-tokens of a character array by composing chunk state maps."""

    def __init__(self, width: int = 64):
        self._width = width
        first = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
        kinds = np.full(0x110000, OTHER, np.uint8)
        kinds[first == ord("L")] = LETTER
        kinds[first == ord("N")] = NUMBER
        space = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                 0x202F, 0x205F, 0x3000]
        kinds[space] = SPACE
        for chars, kind in (("'", APOSTROPHE), ("stmd", STMD), ("rv", RV), ("l", EL), ("e", EE)):
            kinds[[ord(c) for c in chars]] = kind
        self._kinds = kinds
        steps = [_scan_step(s, k) for s in range(_STATES) for k in range(_CLASSES)]
        # States are kept as row offsets, so that a transition is one lookup.
        self._next = np.array([s * _CLASSES for s, _ in steps], np.uint8)
        self._out = np.array([o for _, o in steps], np.uint8)

    def words(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the pre-tokens of ``chars`` (code points)."""
        rows = len(chars) // self._width + 1
        kinds = np.full(rows * self._width, SPACE, np.uint8)
        kinds[:len(chars)] = self._kinds[chars]
        columns = np.ascontiguousarray(kinds.reshape(rows, self._width).T)
        state = self._entry_states(columns)
        marks = np.empty_like(columns)
        for k, column in enumerate(columns):
            at = state + column
            marks[k] = self._out[at]
            state = self._next[at]
        marks = marks.T.reshape(-1)
        starts = (marks & HERE).astype(bool)
        starts[:-1] |= (marks[1:] & BEFORE).astype(bool)
        edges = np.flatnonzero(starts | (kinds == SPACE))
        begins = np.flatnonzero(starts[edges])
        return edges[begins], edges[begins + 1] - edges[begins]

    def _entry_states(self, columns: np.ndarray) -> np.ndarray:
        """The state in which each chunk begins: an exclusive prefix scan of chunk maps."""
        rows = columns.shape[1]
        maps = np.repeat(np.arange(_STATES, dtype=np.uint8)[:, None] * _CLASSES, rows, axis=1)
        for column in columns:
            maps = self._next[maps + column]
        reach = 1
        while reach < rows:
            earlier = maps[:, :-reach] // _CLASSES
            maps = np.concatenate(
                [maps[:, :reach], np.take_along_axis(maps[:, reach:], earlier, axis=0)], axis=1)
            reach *= 2
        return np.concatenate([np.zeros(1, np.uint8), maps[BETWEEN, :-1]])


def _byte_symbols() -> list[str]:
    """The printable character that byte-level tokenizer files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeTransducer:
    """Tokens of a word as the sum of transition outputs; transitions are built when first needed.

    A sequence of tokens is what the merges make of a text exactly if that holds for
    each two neighbours. So the last token of a prefix is the longest vocabulary
    item that ends there and fits the last token of what stands before it, and a state
    needs only the places where a token that is still open may have begun.
    """

    FREE = -1
    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, model: dict, max_states: int = 250_000):
        self._end = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._symbols = _byte_symbols()
        items = [a + b for a, b in merges]
        items += self._symbols + [s + self._end for s in self._symbols]
        self._items = set(items)
        self._open = {""}
        for item in items:
            body = item.removesuffix(self._end) if self._end else item
            self._open.update(body[:k] for k in range(1, len(body) + (body != item)))
        self._max_states = max_states
        self._reset(1 << 16)

    def _reset(self, slots: int) -> None:
        self._fits: dict[tuple[str, str], bool] = {}
        self._lengths: dict[str, list[int]] = {}
        self._steps: dict[tuple[int, str], tuple[int, int]] = {}
        self._ids: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._state_id(("", ((None, 0),)))
        self._clear_table(slots)

    def _clear_table(self, slots: int) -> None:
        self._keys = np.full(slots, self.FREE, np.int64)
        self._next = np.zeros(slots, np.int64)
        self._adds = np.zeros(slots, np.int64)
        self._shift = np.uint64(64 - (slots.bit_length() - 1))
        self._used = 0

    def _state_id(self, state: tuple) -> int:
        known = self._ids.get(state)
        if known is None:
            known = self._ids[state] = len(self._states)
            self._states.append(state)
        return known

    def _merged(self, symbols: list[str]) -> list[str]:
        """What the merges make of ``symbols``, best rank first (only for pairs of tokens)."""
        none = len(self._rank)
        while len(symbols) > 1:
            best, at = min((self._rank.get(pair, none), i)
                           for i, pair in enumerate(zip(symbols, symbols[1:])))
            if best == none:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _split(self, item: str) -> list[str]:
        if self._end and item.endswith(self._end) and len(item) > len(self._end):
            body = item[:-len(self._end)]
            return [*body[:-1], body[-1] + self._end]
        return list(item)

    def _fit(self, left: str, right: str) -> bool:
        known = self._fits.get((left, right))
        if known is None:
            known = self._merged(self._split(left) + self._split(right)) == [left, right]
            self._fits[left, right] = known
        return known

    def _open_lengths(self, tail: str) -> list[int]:
        """Lengths of the ends of ``tail`` with which a token can begin, longest first."""
        known = self._lengths.get(tail)
        if known is None:
            known = [n for n in range(len(tail), -1, -1) if tail[len(tail) - n:] in self._open]
            self._lengths[tail] = known
        return known

    def _step(self, state: int, symbol: str, last: bool) -> tuple[int, int]:
        """Next state and added tokens for one byte."""
        key = (state, symbol + " " if last else symbol)
        known = self._steps.get(key)
        if known is not None:
            return known
        tail, places = self._states[state]
        lengths = self._open_lengths(tail)
        written = symbol + self._end if last else symbol
        for (before, count), n in zip(places, lengths):
            token = tail[len(tail) - n:] + written
            if token in self._items and (before is None or self._fit(before, token)):
                adds = count + 1
                break
        if last:
            found = (0, adds)
        else:
            longer = [(tail[len(tail) - n:] + symbol, place) for place, n in zip(places, lengths)]
            still = [(text, (before, count - adds)) for text, (before, count) in longer
                     if text in self._open]
            reached = (still[0][0] if still else "", (*(p for _, p in still), (token, 0)))
            found = (self._state_id(reached), adds)
        self._steps[key] = found
        return found

    def _advance(self, key: int) -> tuple[int, int]:
        """The transition of a packed state, character and end-of-word flag."""
        state, char, last = key >> 22, key >> 1 & 0x1FFFFF, key & 1
        data = chr(char).encode()
        adds = 0
        for i, byte in enumerate(data):
            state, more = self._step(state, self._symbols[byte], bool(last) and i == len(data) - 1)
            adds += more
        return state, adds

    def _store(self, keys: np.ndarray, reached: np.ndarray, adds: np.ndarray) -> None:
        """Put transitions into the open-addressing table."""
        if 2 * (self._used + len(keys)) > len(self._keys):
            held = self._keys != self.FREE
            old = self._keys[held], self._next[held], self._adds[held]
            slots = len(self._keys)
            while 2 * (len(old[0]) + len(keys)) > slots:
                slots *= 2
            self._clear_table(slots)
            self._store(*old)
        self._used += len(keys)
        mask = np.uint64(len(self._keys) - 1)
        slots = (keys.astype(np.uint64) * self._SPREAD) >> self._shift
        left = np.arange(len(keys))
        while left.size:
            free = left[self._keys[slots[left]] == self.FREE]
            self._keys[slots[free]] = keys[free]
            won = self._keys[slots[left]] == keys[left]
            done = left[won]
            self._next[slots[done]] = reached[done]
            self._adds[slots[done]] = adds[done]
            left = left[~won]
            slots[left] = (slots[left] + np.uint64(1)) & mask

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Table slots of ``keys``; builds the transitions that are missing."""
        mask = np.uint64(len(self._keys) - 1)
        slots = (keys.astype(np.uint64) * self._SPREAD) >> self._shift
        left = np.flatnonzero(self._keys[slots] != keys)
        while left.size:
            missing = self._keys[slots[left]] == self.FREE
            if missing.any():
                fresh = np.unique(keys[left[missing]])
                made = np.array([self._advance(int(k)) for k in fresh], np.int64)
                self._store(fresh, made[:, 0], made[:, 1])
                return self._find(keys)
            slots[left] = (slots[left] + np.uint64(1)) & mask
            left = left[self._keys[slots[left]] != keys[left]]
        return slots

    def count(self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              lockstep: int = 512) -> np.ndarray:
        """Tokens of each word of ``chars``; words up to ``lockstep`` characters advance together."""
        if len(self._states) > self._max_states:
            self._reset(len(self._keys))
        counts = np.zeros(len(starts), np.int64)
        order = np.argsort(-np.minimum(lengths, lockstep + 1), kind="stable")
        long = int(np.count_nonzero(lengths > lockstep))
        for i in order[:long]:
            counts[i] = self._walk(chars[starts[i]:starts[i] + lengths[i]])
        order = order[long:]
        begins, sizes = starts[order], lengths[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        active = np.cumsum(np.bincount(sizes, minlength=1)[::-1])[::-1]  # words of at least k
        for k in range(len(active) - 1):
            n = active[k + 1]
            key = state[:n] << 22 | chars[begins[:n] + k].astype(np.int64) << 1 | (sizes[:n] == k + 1)
            slots = self._find(key)
            state[:n] = self._next[slots]
            total[:n] += self._adds[slots]
        counts[order] = total
        return counts

    def _walk(self, word: np.ndarray) -> int:
        state = total = 0
        for i, char in enumerate(word.tolist()):
            state, adds = self._advance(state << 22 | char << 1 | (i == len(word) - 1))
            total += adds
        return total


class TokenCounter:
    """Counts tokens of texts as the tokenizer of a JSON definition produces them.

    Supports byte-level merge models with the split rule :data:`SPLIT_RULE` and the usual
    normalisation (composed form, lower case). Strings of added tokens count as one
    token each where they stand in a text.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if SPLIT_RULE not in json.dumps(spec["pre_tokenizer"], ensure_ascii=False).replace("\\\\", "\\"):
            raise ValueError("this tokenizer splits words by another rule")
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._scanner = WordScanner()
        self._words = MergeTransducer(spec["model"])

    @staticmethod
    def _normal(text: str) -> str:
        # Each capital sigma becomes the plain small one, wherever it stands in its word.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, texts: list[str | None], block: int = 1 << 20) -> np.ndarray:
        """Tokens of each text; null counts as empty. Works on about ``block`` characters at once."""
        totals = np.zeros(len(texts), np.int64)
        pieces: list[str] = []
        owners: list[int] = []
        held = 0
        for i, text in enumerate(texts):
            parts = [text or ""]
            if self._added and self._added.search(parts[0]):
                totals[i] += len(self._added.findall(parts[0]))
                parts = self._added.split(parts[0])
            for piece in (piece for part in parts for piece in text_pieces(part, block)):
                pieces.append(self._normal(piece))
                owners.append(i)
                held += len(piece)
                if held >= block:
                    self._add(totals, pieces, owners)
                    pieces, owners, held = [], [], 0
        self._add(totals, pieces, owners)
        return totals

    def _add(self, totals: np.ndarray, pieces: list[str], owners: list[int]) -> None:
        if not pieces:
            return
        chars = np.frombuffer(" ".join(pieces).encode("utf-32-le"), np.uint32)
        starts, lengths = self._scanner.words(chars)
        ends = np.cumsum([len(p) + 1 for p in pieces])
        owner = np.array(owners)[np.searchsorted(ends, starts, side="right")]
        np.add.at(totals, owner, self._words.count(chars, starts, lengths))


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """The compiled tokenizer of a Python worker, kept from task to task."""
    return TokenCounter(definition)


def token_count(text: Column, definition: str) -> Column:
    """Column: tokens of ``text`` under the tokenizer whose JSON ``definition`` is given."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition)
        for batch in batches:
            out = [counter.count(texts) for texts in text_groups(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *out]), pa.int64())

    return counted(text)


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    ``definition`` is the content of the tokenizer's JSON file. Returns ``id_col``,
    ``n_bytes``, ``n_tokens`` and ``over_limit``, one row per input row (repeated rows stay
    repeated). A null text counts as empty, an empty table gives an empty one, and further
    columns of ``docs``, whatever their names, are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_count(text, definition).alias("n_tokens"),
    ).select("*", (F.col("n_tokens") > limit).alias("over_limit"))
