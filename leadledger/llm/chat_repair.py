"""Finding faults in the turns of conversations, and the cheapest edits that mend them.

A mended conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Each turn becomes a symbol, its role with its fault. The cheapest edits of any stretch of
symbols form a small matrix: the cost, and the edits as a rope, of getting from one state of the turn
order to another. Matrices of neighbours multiply with minimum and plus.

The sequences of many conversations are compressed together by Re-Pair, which replaces the most
frequent pair of neighbouring symbols by a rule until no pair repeats. A rule's matrix is the
product of its two parts' and is worked out once for all conversations that hold it.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Costs of edits. A truncated turn that is not deleted costs :data:`TRUNCATED` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_SPACE = "\x20\t\n\v\f\r"
# States of the turn order: start, after system, after user, after assistant.
_ENDS = (0, 3)
_STATE = {"s": 1, "u": 2, "a": 3}
_DUE = "uuau"  # the turn that may follow each state; a system turn may come at the start only
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL = ("su", "ua", "au")
_SHORT = 64  # characters up to which edits are kept as plain strings

Rope = str | tuple  # a string, or two ropes in order
Cell = tuple[int, Rope] | None
Matrix = list[list[Cell]]


def _pieces(rope: Rope) -> Iterator[str]:
    rest = [rope]
    while rest:
        rope = rest.pop()
        if isinstance(rope, str):
            yield rope
        else:
            rest += rope[::-1]


def _joined(a: Rope, b: Rope) -> Rope:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= _SHORT:
        return a + b
    return a, b


def _comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` is less than ``b`` as a string; neither is a start of the other."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    lefts, rights, left, right = _pieces(a), _pieces(b), "", ""
    while True:
        left, right = left or next(lefts, ""), right or next(rights, "")
        size = min(len(left), len(right))
        if left[:size] != right[:size] or not size:
            return left < right
        left, right = left[size:], right[size:]


def _better(a: Cell, b: Cell) -> Cell:
    """The cheaper of two; of equal ones that whose edits come first."""
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda cell: cell[0])
    return a if _comes_first(a[1], b[1]) else b


def _product(a: Matrix, b: Matrix) -> Matrix:
    """Edits of two neighbouring stretches.

    Two ways with equal costs never have edits of which one is a start of the other, as both edit the
    same turns. So the first edits of the whole consist of the first edits of its parts.
    """
    out: Matrix = []
    for row in a:
        cells: list[Cell] = [None] * len(b)
        for middle, left in enumerate(row):
            for end, right in enumerate(b[middle]) if left else ():
                if right:
                    cells[end] = _better(cells[end], (left[0] + right[0], _joined(left[1], right[1])))
        out.append(cells)
    return out


def _inserts() -> Matrix:
    """Adding no turn, one, or two; more are never needed in one place."""
    step: Matrix = [[None] * 4 for _ in _DUE]
    for state, due in enumerate(_DUE):
        step[state][_STATE[due]] = INSERT, "I"
    out = _product(step, step)
    for state in range(4):
        out[state] = [_better(cell, one) for cell, one in zip(out[state], step[state])]
        out[state][state] = 0, ""
    return out


def _edits(initial: str, fault: str) -> Matrix:
    """The edits of one turn."""
    out: Matrix = [[None] * 4 for _ in _DUE]
    extra = TRUNCATED if fault == "truncated" else 0
    for state, due in enumerate(_DUE):
        out[state][state] = DELETE, "D"
        if fault not in ("blank", "duplicate"):
            out[state][_STATE[due]] = REROLE + extra, "R"
            if initial == due or initial == "s" and state == 0:
                out[state][_STATE[initial]] = KEEP + extra, "K"
    return out


class EditRules:
    """Matrices of symbols and of pairs of them, each worked out when it is first needed."""

    def __init__(self, most: int = 100_000):
        self.most = most
        self.inserts = _inserts()
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.matrices: list[Matrix] = []

    def _number(self, key: tuple, matrix: Matrix | None = None) -> int:
        if key not in self.numbers:
            self.numbers[key] = len(self.matrices)
            self.matrices.append(matrix or _product(self.matrices[key[0]], self.matrices[key[1]]))
        return self.numbers[key]

    def turn(self, initial: str, fault: str) -> int:
        """The symbol of a turn."""
        key = ("", "delete") if fault in ("blank", "duplicate") else (initial if initial in _STATE else "", fault)
        return self.numbers[key] if key in self.numbers else self._number(
            key, _product(_edits(initial, fault), self.inserts))

    def compress(self, sequences: Iterable[tuple[int, ...]]) -> list[list[int]]:
        """``sequences`` with repeated pairs replaced by rules, the most frequent pair first."""
        symbols: list[int | None] = [None]
        for sequence in sequences:
            symbols += [*sequence, None]
        after, before = [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        places: defaultdict[tuple, set[int]] = defaultdict(set)
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if None not in pair:
                places[pair].add(at)
        queue = [(-len(found), pair) for pair, found in places.items()]
        heapq.heapify(queue)
        while queue and queue[0][0] < -1:
            count, pair = heapq.heappop(queue)
            if -count != len(places[pair]):
                heapq.heappush(queue, (-len(places[pair]), pair))
                continue
            rule, changed = self._number(pair), set()
            for at in sorted(places.pop(pair)):
                second = after[at]
                if symbols[at] != pair[0] or second >= len(symbols) or symbols[second] != pair[1]:
                    continue  # its first symbol went into the pair before
                left, right = before[at], after[second]
                for place, old, new in ((left, (symbols[left], pair[0]), (symbols[left], rule)),
                                        (second, (pair[1], symbols[right]), (rule, symbols[right]))):
                    if None not in old:
                        places[old].discard(place)
                        places[new].add(place if place == left else at)
                        changed.add(new)
                symbols[at], symbols[second] = rule, None
                after[at], before[right] = right, at
            for new in changed:
                heapq.heappush(queue, (-len(places[new]), new))
        out, at = [], 0
        while after[at] < len(symbols):
            at = after[at]
            if symbols[before[at]] is None:
                out.append([])
            if symbols[at] is not None:
                out[-1].append(symbols[at])
        return out

    def cheapest(self, sequence: list[int]) -> tuple[int, str]:
        """Cost and edits of a whole conversation."""
        while len(sequence) > 1:
            pairs = zip(sequence[::2], sequence[1::2])
            sequence = [*(self._number(pair) for pair in pairs), *sequence[len(sequence) & ~1:]]
        whole = _product([self.inserts[0]], self.matrices[sequence[0]]) if sequence else [self.inserts[0]]
        cost, edits = _better(*(whole[0][end] for end in _ENDS))
        return cost, "".join(_pieces(edits))

    def repair_all(self, sequences: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, str]]:
        """:meth:`cheapest` of each different sequence."""
        distinct = list(dict.fromkeys(sequences))
        return {s: self.cheapest(short) for s, short in zip(distinct, self.compress(distinct))}


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or none (empty)."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        out.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def mended_turns(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` after the edits ``audit``."""
    out, rest, state = [], iter(turns), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            role = role if edit == "K" else _ROLES[_DUE[state]]
            state = _STATE[role[0]]
            out.append((role, text))
    return out


REPAIR = ("struct<gaps: bigint, blank: bigint, duplicate: bigint, truncated: bigint, illegal: bigint, "
          "cost: bigint, audit: string, turns: array<struct<role: string, text: string>>>")
_ARROW = pa.struct([*((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _numbering_gaps(numbers: list[int | None]) -> int:
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def _repair_column(turns: Column) -> Column:

    @F.arrow_udf(REPAIR)
    def repaired(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = EditRules()
        for batch in batches:
            chats = [([t["turn"] for t in chat], [(t["role"] or "", t["text"] or "") for t in chat])
                     for chat in batch.to_pylist()]
            if len(rules.matrices) > rules.most:
                rules.clear()
            faults = [turn_faults(chat) for _, chat in chats]
            sequences = [tuple(rules.turn(role[:1], fault) for (role, _), fault in zip(chat, found))
                         for (_, chat), found in zip(chats, faults)]
            edits = rules.repair_all(sequences)
            out = []
            for (numbers, chat), found, sequence in zip(chats, faults, sequences):
                cost, audit = edits[sequence]
                initials = [role[:1] for role, _ in chat]
                out.append({
                    "gaps": _numbering_gaps(numbers), "cost": cost, "audit": audit,
                    **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
                    "turns": [{"role": role, "text": text} for role, text in mended_turns(chat, audit)]})
            yield pa.array(out, _ARROW)

    return repaired(turns)


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and the mended turns.

    Returns ``id_col``; ``gaps`` (numbers missing between the first and the last turn number);
    how many turns are ``blank``, else ``duplicate`` (role and text seen before), else ``truncated`` (no
    closing mark); ``illegal`` (neighbours whose roles may not follow each other); ``cost`` and ``audit``
    of the edits in order: K keep, R change the role, D delete, I insert an empty turn; and ``turns``.
    Blank and duplicate turns are always deleted. Equal costs: the first audit by alphabet.

    Turns are in order of ``turn_col``, null first; rows of one turn follow role and text. A null role
    or text is empty; a row with neither only names its conversation, which may have no turns at
    all. An empty table gives an empty one; other columns are not read. A conversation is one
    training text, so all its turns meet in one row.
    """
    says = F.coalesce(role_col, text_col).isNotNull()
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    chats = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(F.when(says, turn))).alias("_turns"))
    return chats.select(id_col, _repair_column(F.col("_turns")).alias("_repair")).select(id_col, "_repair.*")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``repaired`` with a digest of the mended turns in their place."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
