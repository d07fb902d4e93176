"""Finding stretches of words that repeat with a period, and collapsing them to one turn.

Periods below :data:`DIRECT` are found by comparing each word with the one a period later. For
longer ones a string synchronising set is taken at each dyadic scale t: position i belongs to it if
the least hash of the t-word windows starting in [i, i + t] stands at either end. The choice
depends on the 2t words from i only, so in a run of period p both i and i + p are chosen, and any t
neighbouring places of a run hold a chosen one. Chosen places with equal 2t words that follow each
other at a distance from t to 2t propose that distance as a period. Windows inside highly periodic
regions are left out, as they would make every place a chosen one; their periods are known from
smaller scales.

Whole texts are searched, many at a time, in time that grows with their length and its logarithm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import text_groups

#: A run has at least so many words and so many turns of its period.
MIN_WORDS, MIN_TURNS = 6, 4
#: Shorter periods are compared directly; a power of two.
DIRECT = 8
_OMITTED = np.uint32(0xFFFFFFFF)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of pairs."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _short_periods(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (start, end, period) of stretches with a period below :data:`DIRECT`."""
    for period in range(1, DIRECT):
        same = np.zeros(max(0, len(codes) - period) + 2, bool)
        same[1:-1] = codes[:-period] == codes[period:]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (MIN_TURNS - 1) * period
        yield np.stack([starts[long], ends[long] + period, np.full(long.sum(), period)], axis=1)


def _window_minimum(values: np.ndarray, scale: int) -> np.ndarray:
    """Least of the ``scale + 1`` values from each place on; ``scale`` is a power of two."""
    least, width = values, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:-1], least[1:])


def _chosen(windows: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set, given hashes of the ``scale`` words from each place on."""
    order = (windows >> np.uint64(32)).astype(np.uint32)
    regular = runs[(runs[:, 2] * MIN_TURNS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    if len(regular):
        depth = np.zeros(len(windows) + 1, np.int32)
        np.add.at(depth, regular[:, 0], 1)
        np.add.at(depth, regular[:, 1] - scale + 1, -1)
        order[np.cumsum(depth[:-1]) > 0] = _OMITTED
    least = _window_minimum(order, scale)
    return np.flatnonzero(((least == order[:len(least)]) | (least == order[scale:])) & (least != _OMITTED))


def _matching(codes: np.ndarray, places: np.ndarray, periods: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from each place on, going by ``step``, equal the one a period later, up to ``most``."""
    out = np.empty(len(places), np.int64)
    size = max(1, (1 << 18) // most)
    for at in range(0, len(places), size):
        here = places[at:at + size, None] + step * np.arange(most)
        later = here + periods[at:at + size, None]
        inside = (here >= 0) & (later < len(codes))
        same = inside & (codes[np.where(inside, here, 0)] == codes[np.where(inside, later, 0)])
        out[at:at + size] = np.where(same.all(axis=1), most, same.argmin(axis=1))
    return out


def _long_periods(codes: np.ndarray, chosen: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Rows (start, end, period) of runs whose period is from ``scale`` to twice that."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = chosen[order], contexts[order]
    distance = places[1:] - places[:-1]
    near = (contexts[1:] == contexts[:-1]) & (distance >= scale) & (distance < 2 * scale)
    starts, periods = places[:-1][near], distance[near]
    # Each proposal vouches for 2 x scale words; in a run they overlap.
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    first = np.ones(len(starts), bool)
    first[1:] = (periods[1:] != periods[:-1]) | (starts[1:] > starts[:-1] + 2 * scale)
    last = np.append(first[1:], True)[:len(first)]
    starts, ends, periods = starts[first], starts[last] + 2 * scale, periods[first]
    possible = ends - starts + 2 * scale >= (MIN_TURNS - 1) * periods
    starts, ends, periods = starts[possible], ends[possible], periods[possible]
    starts = starts - _matching(codes, starts - 1, periods, scale, -1)
    ends = ends + _matching(codes, ends, periods, scale, 1)
    long = ends - starts >= (MIN_TURNS - 1) * periods
    return np.stack([starts[long], ends[long] + periods[long], periods[long]], axis=1)


def periodic_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, smallest period) of all runs in ``codes``, by start and then period.

    ``codes`` are whole numbers, one per word. Texts can be searched together with a number between
    them that occurs nowhere else; ``longest`` is the length of the longest.
    """
    runs = np.concatenate([*_short_periods(codes), np.empty((0, 3), np.int64)])
    windows, scale = _mix(codes.astype(np.uint64), np.uint64(1)), 1
    while scale * MIN_TURNS <= longest:
        doubled = _mix(windows[:-scale], windows[scale:])
        if scale >= DIRECT:
            chosen = _chosen(windows, scale, runs)
            runs = np.concatenate([runs, _long_periods(codes, chosen, doubled[chosen], scale)])
        windows, scale = doubled, 2 * scale
    # A multiple of the smallest period has the same stretch.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    own = np.ones(len(runs), bool)
    own[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[own & (runs[:, 1] - runs[:, 0] >= MIN_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """For each text its runs (start, length, period; words numbered from 0) and the collapsed text."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    # bytes.split knows ASCII white space only.
    words = [t.encode().split() for t in texts]
    firsts = np.cumsum([0, *(len(w) + 1 for w in words)])
    codes = np.empty(firsts[-1], np.int64)
    for k, (own, first) in enumerate(zip(words, firsts)):
        codes[first:first + len(own)] = np.fromiter(map(number.__getitem__, own), np.int64, len(own))
        codes[first + len(own)] = -1 - k
    runs = periodic_runs(codes, max(map(len, words), default=0))
    cuts = np.searchsorted(runs[:, 0], firsts)
    found, collapsed = [], []
    for k, own in enumerate(words):
        mine = runs[cuts[k]:cuts[k + 1]] - [firsts[k], firsts[k], 0]
        if len(mine):
            keep = np.ones(len(own), bool)
            for start, end, period in mine:
                keep[start + period:end] = False
            own = compress(own, keep)
        found.append(np.stack([mine[:, 0], mine[:, 1] - mine[:, 0], mine[:, 2]], axis=1))
        collapsed.append(b" ".join(own))
    return found, collapsed


def collapse_runs(text: Column) -> Column:
    """Column: struct of ``runs`` (see :data:`RUNS`) and collapsed ``text`` (null: empty)."""

    @F.arrow_udf(f"struct<runs: {RUNS}, text: string>")
    def collapsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts = [np.empty((0, 3), np.int64)], []
            for group in text_groups(batch):
                found, short = runs_of_texts(group)
                runs += found
                texts += short
            starts = pa.array(np.cumsum([len(r) for r in runs]), pa.int32())
            fields = [pa.array(column) for column in np.concatenate(runs).T]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                 pa.array(texts, pa.string())], ["runs", "text"])

    return collapsed(text)


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and collapsed ``text`` of every document.

    A run is a stretch of words with smallest period p, at least :data:`MIN_WORDS` and 4 x p long,
    that no neighbouring word extends. Words are runs of characters other than ASCII white space,
    numbered from 0; ``runs`` is in order of start and period. The collapsed text leaves out what
    follows the first p words of a run, and joins the other words by one space. Null and
    empty texts have no runs and an empty text; repeated rows stay; an empty table gives an empty
    one; other columns are not read.
    """
    return (docs.select(F.col(id_col), collapse_runs(F.col(text_col)).alias("_found"))
            .select(id_col, "_found.runs", "_found.text"))


def strongest_run(runs: Column) -> Column:
    """The run with most turns of its period, counted exactly; the first one on a tie, null without runs."""
    beats = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(beats(run, best), run).otherwise(best))


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of runs, the strongest one, and digests of what :func:`find_runs` returns."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("_best")
    return found.withColumn("_best", strongest_run(F.col("runs"))).select(
        id_col, F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
