"""Periodic runs against a plain search for every period.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmix.llm import jobs
from salesmix.llm.repetition import find_runs, periodic_runs
from salesmix.llm.suffix_tree import CommonLength


def plain_runs(words, least_words, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start:start + length]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if end > start and length >= max(least_words, least_periods * period) and not smaller:
                found.append([start, length, period])
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


repetitive = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 7)), max_size=6).map(
    lambda parts: [word for words, times in parts for word in words * times]
)


@settings(max_examples=500, deadline=None)
@given(repetitive, st.sampled_from([(6, 4), (2, 2), (1, 3)]))
def test_all_runs_are_found(words, least):
    assert find_runs(np.array(words, dtype=np.int64), *least).tolist() == plain_runs(words, *least)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=40))
def test_common_lengths(words):
    words = [*words, 3]
    a, b = np.array([(a, b) for a in range(len(words)) for b in range(len(words)) if a != b]).T
    plain = [next(n for n in range(len(words)) if words[x + n] != words[y + n]) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
    assert CommonLength(words)(a, b).tolist() == plain


def test_runs_and_collapsed_texts(spark):
    texts = [
        None, "", " \n", "one two three", "a b\ta b\x0ba b a  b", "Ha ha " * 3 + "ha ha ha ha ha ha", "x " * 5, "x " * 6 + "y " * 30_000,
        "é é " * 7, "start " + "p q r " * 40 + "p end", "x " * 6,
    ]
    rows = [(n, text, "clash", 1) for n, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4], (None, texts[4], "clash", 2)], "doc_id long, text string, runs string, start int").repartition(3)
    found = periodic_runs(table)
    assert found.columns == ["doc_id", "runs", "longest_run", "collapsed"]
    got = sorted(((row.doc_id, [tuple(run) for run in row.runs], row.longest_run and tuple(row.longest_run), row.collapsed) for row in found.collect()), key=str)
    none = ([], None)
    assert got == sorted([
        (0, *none, ""), (1, *none, ""), (2, *none, ""), (3, *none, "one two three"), (4, [(0, 8, 2)], (0, 8, 2), "a b"),
        (5, [(5, 7, 1)], (5, 7, 1), "Ha ha Ha ha Ha ha"), (6, *none, "x x x x x"),
        (7, [(0, 6, 1), (6, 30_000, 1)], (6, 30_000, 1), "x y"), (8, [(0, 7, 1)], (0, 7, 1), "é é"),
        (9, [(1, 121, 3)], (1, 121, 3), "start p q r end"), (10, [(0, 6, 1)], (0, 6, 1), "x"),
        (4, [(0, 8, 2)], (0, 8, 2), "a b"), (None, [(0, 8, 2)], (0, 8, 2), "a b"),
    ], key=str)
    assert periodic_runs(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(table, least_periods=1)


def test_summary_of_runs(spark):
    rows = spark.createDataFrame([(1, "a b " * 5), (2, "plain")], "doc_id long, text string")
    first, second = jobs.run_summary(rows).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 1, 0, 10, 2, 5000)
    assert tuple(second)[:6] == (2, 0, None, None, None, None)
    plain = [hashlib.sha256(text).hexdigest() for text in (b"0,10,2\n", b"a b", b"", b"plain")]
    assert [*tuple(first)[6:], *tuple(second)[6:]] == plain
