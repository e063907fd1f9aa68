"""Periodic runs in texts: stretches of words that repeat the same few words again and again.

Every run holds a Lyndon word of its period's length: one that is smaller than all its own endings, for one of two
opposite orders of the words.  The longest Lyndon word from each place on ends where the next smaller suffix starts, so
the places of a text give at most two candidates each.  A candidate is extended in both directions as far as words one
period apart agree, with suffix trees of the text and of its reversal, and it is a run if it gets long enough.

Any two neighbouring words of a run stand together once in almost every period.  Words whose neighbourhood is too rare
for that can't be in a run; each stretch of them is one word that occurs nowhere else in the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.suffix_tree import CommonLength
from salesmix.llm.tokens import steps

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeating(codes: np.ndarray, times: int) -> np.ndarray:
    """Whether each word and the next one can be in one run: their pair occurs ``times`` times in the stretch of such
    pairs around it."""
    alive = np.ones(max(0, len(codes) - 1), dtype=bool)
    if times < 2 or not len(alive):
        return alive
    pair = np.unique(codes[:-1] * (codes.max() + 1) + codes[1:], return_inverse=True)[1]
    while True:
        at = np.flatnonzero(alive)
        stretch = np.cumsum(np.diff(at, prepend=-1) > 1)
        _, same, count = np.unique(stretch * len(codes) + pair[at], return_inverse=True, return_counts=True)
        rare = count[same] < times
        if not rare.any():
            return alive
        alive[at[rare]] = False


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    out, open_places = [len(rank)] * len(rank), []
    for at, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            out[open_places.pop()] = at
        open_places.append(at)
    return np.array(out)


def find_runs(codes: np.ndarray, least_words: int = 6, least_periods: int = 4) -> np.ndarray:
    """start, length and period of every run in a sequence of words (numbers from 0), by start and then period."""
    together = repeating(codes, least_periods - 1)
    if not together.any():
        return np.zeros((0, 3), dtype=np.int64)
    inside = np.append(together, False) | np.insert(together, 0, False)
    # Between stretches that touch, and instead of the words outside, stands a word of its own each time.
    starts = np.flatnonzero(inside & ~np.insert(together, 0, False))
    ends = np.flatnonzero(inside & ~np.append(together, False)) + 1
    lengths = ends - starts
    place = np.repeat(starts - (np.cumsum(lengths) - lengths + np.arange(len(starts))), lengths)
    kept = np.arange(len(place)) + np.repeat(np.arange(len(starts)), lengths)
    original = np.full(len(place) + len(starts), -1)
    original[kept] = kept + place
    gaps = np.flatnonzero(original < 0)
    words = np.empty(len(original), dtype=np.int64)
    words[kept] = np.unique(codes[original[kept]], return_inverse=True)[1] + len(gaps)
    words[gaps] = np.arange(len(gaps))

    n = len(words)
    after = CommonLength(words.tolist())
    before = CommonLength([*words[-2::-1].tolist(), int(words[-1])])  # the last word is a gap in both
    rank = after.rank.tolist()
    at = np.tile(np.arange(n), 2)
    end = np.concatenate([next_smaller(rank), next_smaller([-r for r in rank])])
    at, end = at[end < n], end[end < n]
    period, right = end - at, after(at, end)
    left = np.zeros(len(at), dtype=np.int64)
    inner = at > 0
    left[inner] = before(n - 1 - at[inner], n - 1 - end[inner])
    length = left + period + right
    long = length >= np.maximum(least_words, least_periods * period)
    found = np.unique(np.stack([original[(at - left)[long]], length[long], period[long]], axis=1), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def periodic_runs(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 6, least_periods: int = 4
) -> DataFrame:
    """All periodic runs of each whole text, and the text without their repetitions.

    Words are what stands between ASCII white space.  A run is a longest stretch of words in which words one period
    apart are the same, of ``least_words`` words and ``least_periods`` (2 or more) periods at least; its period is the
    smallest possible.  Returns a row for each row of ``documents``: the id column, runs (start, counted in words from
    0, length and period, ordered by start and then period), longest_run (the one with the most periods, of equal ones
    the first, then the one with the smaller period; missing without runs) and collapsed (the words that are in no run
    after its first period, joined by single spaces).  A missing or empty text has no words.  A text is worked on
    in one piece, in memory that grows with it.
    """
    if least_periods < 2:
        raise ValueError("a run has two periods at least")

    def one(text: str | None) -> tuple[list[dict[str, int]], dict[str, int] | None, str]:
        words = (text or "").encode().split()
        numbers: dict[bytes, int] = {}
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
        runs = [dict(zip(("start", "length", "period"), run, strict=True)) for run in find_runs(codes, least_words, least_periods).tolist()]
        if not runs:
            return runs, None, b" ".join(words).decode()
        longest = min(runs, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]))
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        return runs, longest, b" ".join([words[i] for i in kept.tolist()]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text_column):
                runs, longest, collapsed = zip(*map(one, part.column(text_column).to_pylist()), strict=True)
                columns = [part.column(id_column), pa.array(runs, pa.list_(RUN)), pa.array(longest, RUN), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "runs", "longest_run", "collapsed"])

    kind = "struct<start: long, length: long, period: long>"
    id_type = dict(documents.dtypes)[id_column]
    rows = documents.select(id_column, F.col(text_column).cast("string").alias(text_column))
    return rows.mapInArrow(run, f"`{id_column}` {id_type}, runs array<{kind}>, longest_run {kind}, collapsed string")
