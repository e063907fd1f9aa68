"""Mixes of sources against exhaustive search and the rules for their targets.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmix.llm.mixing import choose, fill, mix


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.integers(1, 4), min_size=1, max_size=5), st.integers(0, 150))
def test_table_comes_as_near_to_the_budget_as_lengths_allow(documents, budget):
    lengths, counts = np.array(list(documents)), np.array(list(documents.values()))
    taken = fill(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    sums = (sum(a * b for a, b in zip(lengths.tolist(), c, strict=True)) for c in itertools.product(*(range(n + 1) for n in counts)))
    assert abs(int(taken @ lengths) - budget) == min(abs(s - budget) for s in sums)


@pytest.mark.parametrize("part", [0.0, 0.1, 0.5, 0.999, 1.0, 1.7, 3.0])
def test_large_budgets_are_met_and_keep_the_lengths_in_proportion(part):
    lengths, counts = np.arange(2000), np.arange(2000) % 37 + 20
    size = int(lengths @ counts)
    copies, extra = choose(lengths, counts, round(size * part))
    assert copies * size + int(extra @ lengths) == round(size * part)
    assert (extra <= counts).all()
    short, long = (extra[a:b].sum() / counts[a:b].sum() for a, b in ((200, 800), (1200, 1800)))
    assert abs(short - long) < 0.05


def expected_targets(sizes, most=3):
    """Shares by weight, where what is over a limit is shared again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [n for n in names if n not in fixed]
        left = total - sum(fixed.values())
        share = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        over = {n: most * sizes[n] for n in free if share[n] > most * sizes[n]}
        if not over:
            return fixed | share
        fixed |= over


def test_sources_get_their_targets_from_whole_documents(spark):
    texts = {"a": 3, "b": 40, "é": 250, "z": 900, None: 30}
    rows = [(n * 10_000 + i, "w " * (i % 23), source) for n, (source, count) in enumerate(texts.items()) for i in range(count)]
    rows += [(-1, None, "a"), (-2, "", "a"), (-3, "\x0b\x1c  x", "b"), (7, "same", "z"), (7, "same", "z"), (None, "no id", "z"), (-4, "y " * 60_000, "z")]
    table = spark.createDataFrame([(*row, 1, "clash") for row in rows], "doc_id long, text string, source string, size int, target string").repartition(5)
    found = mix(table)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == sorted(map(tuple, mix(table.repartition(3)).collect()), key=str)
    assert len(got) == len(rows)
    source_of = {row[0]: row[2] for row in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for document, size, _, target, words in got:
        source = source_of[document]
        sizes[source] += size
        taken[source] += words
        targets[source] = target
        assert words in {0, size, 2 * size, 3 * size}
    assert {source_of[row[0]]: row[2] for row in got} == sizes
    assert targets == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[source] - targets[source]) <= 1 for source in sizes)


def test_mix_of_nothing_is_empty(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert sorted(map(tuple, mix(blank).collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
