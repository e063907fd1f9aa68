"""Stages of the corpus pipeline on rows of their own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from salesmix.llm.line_dedup import repeated_lines

SCHEMA = "doc_id long, text string, source string, n_chars long, score string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, some of them toxic or shouted, and odd rows; their kinds by id, and their folder."""
    chance, kinds, rows, labels = random.Random(21), {}, [], []
    words = ["".join(chance.choice("aeioulnrstmd") for _ in range(chance.randrange(2, 9))) for _ in range(3000)]
    for n in range(700):
        text = [chance.choice(words) for _ in range(chance.randrange(30, 150))]
        kinds[n] = "toxic" if n % 7 == 0 else "bad" if n % 7 == 3 else "good"
        if kinds[n] == "toxic":
            for _ in range(4):
                text.insert(chance.randrange(len(text)), chance.choice(["zgrubbik", "wpozzkar", "mukkvex"]))
        text = " ".join(text)
        rows.append((n, text.upper().replace(" ", "!! ") if kinds[n] == "bad" else text))
        labels.append((n, int(kinds[n] != "bad"), int(kinds[n] == "toxic")))
    rows += [(1000, None), (1001, ""), (1002, rows[1][1]), (1003, " ".join(chance.choices(words, k=60_000))), (1003, rows[2][1]), (None, rows[4][1])]
    folder = tmp_path_factory.mktemp("run-corpus")
    table = spark.createDataFrame([(i, t, "s", len(t or ""), "clash") for i, t in rows], SCHEMA)
    table.repartition(3).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return kinds, table, str(folder)


@pytest.mark.parametrize(("stage", "kind"), [(corpus_pipeline.keep_good, "bad"), (corpus_pipeline.drop_toxic, "toxic")])
def test_classifying_stages_reject_one_kind_and_keep_the_rest(spark, corpus, stage, kind):
    kinds, table, folder = corpus
    kept = stage(spark, table, folder)
    assert kept.columns == table.columns
    ids = {row.doc_id for row in kept.select("doc_id").collect()}
    rejected = {n for n in kinds if n not in ids}
    right = {n for n in kinds if kinds[n] == kind}
    assert len(rejected & right) > 0.95 * len(right) and len(rejected - right) < 0.02 * len(kinds)
    assert {1002, 1003, None} <= ids
    assert stage(spark, table.limit(0), folder).count() == 0


def test_repeated_lines_go_with_their_documents(spark):
    repeated, own = "this line stands in many of the documents here", "some words of its own are in this line"
    rows = [(1, f"{repeated}\n{own} one"), (2, repeated), (3, f"{repeated}\nshort"), (4, None), (5, ""), (5, repeated), (None, repeated), (6, "w " * 50_000)]
    table = spark.createDataFrame([(i, t, "s", len(t or ""), "clash") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_repeated_lines(spark, table, "")
    assert kept.columns == table.columns
    found = {(row.doc_id, row.text, row.n_chars) for row in kept.collect()}
    assert {(1, rows[0][1], len(rows[0][1])), (3, "short", 5), (4, None, None)} <= found
    assert not any(row[0] == 2 for row in found)


def test_lines_of_documents_that_share_an_id(spark):
    long = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"{long}\n{long} twelve"), (1, None), (1, "x"), (2, f"{long}\nx"), (2, f"{long}\nx"), (3, None)]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.n_lines, tuple(r.repeated)) for r in found.collect()} == {(1, 2, (1,)), (2, 2, (0,)), (3, 0, ())}


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    kinds, table, folder = corpus
    pieces = corpus_pipeline.run(spark, folder)
    whole = pieces.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).collect()
    packed = {row.doc_id for row in whole}
    assert all(row["sum(length)"] == row["max(doc_tokens)"] for row in whole if row.doc_id not in (None, 1003))
    good = {n for n in kinds if kinds[n] == "good"}
    assert len(packed & good) > 0.97 * len(good) and len(packed & (set(kinds) - good)) < 0.05 * len(kinds)
    assert 1002 not in packed  # a copy of document 1


def test_documents_without_an_id_pass_near_duplicate_removal(spark):
    text = "one two three four five six seven eight"
    rows = [(1, text, "a"), (2, text, "b"), (None, text, "c"), (None, "something else", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.source for r in kept.collect()) == ["a", "c", "d"]
