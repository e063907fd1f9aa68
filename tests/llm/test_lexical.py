"""Ranked lexical search against a plain computation of every score.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salesmix.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, document string, score int, length int"


def plain_search(documents, items, k):
    counted = [(i, Counter(found), len(found)) for i, text in documents if (found := TERM.findall((text or "").translate(LOWER)))]
    n_documents, n_terms = len(counted), sum(n for _, _, n in counted)
    holding = Counter(term for _, counts, _ in counted for term in counts)
    out = []
    for item, text in items:
        wanted = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for document, counts, n in counted:
            norm = 75 + 25 * n * n_documents // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
                for term, times in wanted.items() if counts[term]
            )
            if score > 0:
                scores.append((-score, document is None, document))
        out += [(item, rank, document, -score) for rank, (score, _, document) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 200]))) for _ in range(500)]
    odd = [None, "", " .,! ", "W1 w1-W1", "Ærø ærø  w2", "x" * 50_000, "w3 " * 60_000]
    documents = [*enumerate(texts + odd), *enumerate(texts[:30], 1000), (3, texts[3]), (None, texts[4])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 w1 W2"), (94, "Ærø"), (95, texts[7]), (None, "w5 w6")]
    return documents, items


def test_search_finds_the_best_documents_exactly(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical, "BUCKET", 64)  # so that most of these rows lie beyond the first bucket
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 20)
    documents, items = rows
    table = spark.createDataFrame([(*row, "clash", 1, 2) for row in documents], DOCUMENTS).repartition(5)
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical.ranked_search(table, queries, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(documents, items, 7)


def test_search_over_empty_tables_finds_nothing(spark, rows):
    documents = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame(rows[0][:5], "doc_id long, text string")
    queries = spark.createDataFrame(rows[1][:3], "item_id long, text string")
    assert lexical.ranked_search(documents, queries).count() == 0
    assert lexical.ranked_search(some, queries.limit(0)).count() == 0
