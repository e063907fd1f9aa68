"""Tokens, packing, token files, rollups and byte-level BPE against the libraries they must agree with."""

from __future__ import annotations

import base64
import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmix.llm import byte_bpe, packing, token_files, token_rollup
from salesmix.llm.tokens import definition_text, steps, word_tokenizer

WORDS = definition_text(None, "word_bpe_49k.json")
RANKS = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

#: Made up for the tests.
TEXTS = [
    None, "", " ", "\n\n", "word", "It's 'tis I'LL, a.b. c,, d_. e", "Ångström straße İstanbul ΟΔΟΣ", "１２ ½ 漢字。😀 x😀.",
    "<|endoftext|> x<|startoftext|>.", "a\x01b \x1c c\t\x0b d", "  two  spaces \n and  lines ", "x" * 9000, "the cat sat, the dog ran. " * 2500,
    "word", "thandou oneth, ertion. Reble thing!",
]
SCHEMA = "doc_id long, text string, source string, lang string, ids string, start int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, None if n % 5 == 0 else f"s{n % 2}", "en", "clash", 7) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def word_ids(text, end):
    return [*word_tokenizer(WORDS).library.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="abEé'.,!_ \n\t1²漢<|>́\x1c", max_size=40), min_size=1, max_size=5))
def test_words_are_encoded_as_by_the_library(texts):
    tokenizer = word_tokenizer(WORDS)
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [word_ids(t, 0)[:-1] for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="abcdetrsth'.! \n\t1é漢😀\x01\x1c ", max_size=60), min_size=1, max_size=5))
def test_bytes_are_encoded_as_by_tiktoken(texts):
    codec = byte_bpe.byte_bpe(RANKS)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    ids, offsets = codec.encode(pa.array(texts))
    parts = [ids.slice(a, b - a) for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
    assert [p.to_pylist() for p in parts] == [reference.encode_ordinary(t) for t in texts]
    for window in (1, 3):
        assert ["".join(codec.decode_stream(p, window)) for p in parts] == texts


def test_unused_memory_is_given_back_between_steps(monkeypatch):
    given_back = []
    pool = SimpleNamespace(release_unused=lambda: given_back.append(True))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batch = pa.record_batch({"text": ["ten bytes."] * 3 + [None]})
    assert [len(part) for part in steps(batch, "text", 10)] == [1, 1, 1, 1]
    assert len(given_back) == 4


def test_rare_words_leave_no_states_behind():
    codec = byte_bpe.ByteBpe(RANKS)
    words = [f" {a}qz{b}xk{c}" for a in "abcdefgh" for b in "iou" for c in "vwxyz"]  # made up for the test
    ids, offsets = codec.encode(pa.array(["".join(words), "w" * 300]))
    expected = [codec.transducer.encode(w.encode()) for w in words]
    assert ids.to_pylist()[:offsets[1]] == sum(expected, [])
    again = byte_bpe.ByteBpe(RANKS)
    again.encode(pa.array(["".join(words)]))
    assert len(again.transducer.states) == 1


def test_ranks_file_is_read():
    first = RANKS.split("\n", 1)[0].split()
    assert byte_bpe.byte_bpe(RANKS).ranks[base64.b64decode(first[0])] == int(first[1])


@given(st.binary(max_size=30), st.integers(1, 5))
def test_utf8_stream_equals_decoding_at_once(data, size):
    stream = byte_bpe.Utf8Stream()
    out = "".join(stream.feed(data[i:i + size]) for i in range(0, len(data), size)) + stream.feed(b"", last=True)
    assert out == data.decode("utf-8", errors="replace")


def test_round_trip_of_whole_texts(documents):
    rows = {r.doc_id: r for r in byte_bpe.round_trip(documents, RANKS).collect()}
    assert {n: r.decoded for n, r in rows.items()} == {n: t or "" for n, t in enumerate(TEXTS)}
    assert all(r.n_tokens == len(r.token_ids.split()) for r in rows.values())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=80))
def test_pieces_cover_documents_and_fill_sequences(lengths):
    document, start, length, sequence, offset = packing.pack_lengths(np.array(lengths), 64)
    covered = {}
    for d, s, n in zip(document.tolist(), start.tolist(), length.tolist(), strict=True):
        assert s == covered.get(d, 0)
        covered[d] = s + n
    assert [covered[d] for d in range(len(lengths))] == lengths
    filled = {}
    for q, o, n in sorted(zip(sequence.tolist(), offset.tolist(), length.tolist(), strict=True)):
        assert o == filled.get(q, 0)
        filled[q] = o + n
    assert max(filled.values()) <= 64 and len(filled) == -(-sum(lengths) // 64)


def test_packed_ids_are_those_of_the_documents(documents):
    pieces = {}
    for r in packing.pack(documents, WORDS, 2).orderBy("doc_id", "start").collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for n, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(p.ids for p in pieces[n]), dtype="<u4").tolist()
        assert ids == word_ids(text, 2) and pieces[n][0].doc_tokens == len(ids)


def test_token_files_hold_all_ids_in_order(spark, documents, scratch):
    files = token_files.write_token_files(documents, str(scratch), WORDS, 1, length=16)
    before = 0
    for row in token_files.read_token_files(spark, files).orderBy("doc_id").collect():
        ids = word_ids(TEXTS[row.doc_id], 1)
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), checksum(ids))
        before += len(ids)
    tokens, mask = token_files.TokenFile(files[0]["path"]).sequence(0)
    assert len(tokens) == len(mask) == 16 and not tokens.flags.owndata


def test_empty_tables_give_no_rows(spark, documents, scratch):
    none = documents.limit(0)
    assert packing.pack(none, WORDS, 2).count() == 0
    assert byte_bpe.round_trip(none, RANKS).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(none, str(scratch), WORDS, 1)).count() == 0


def test_rollup_follows_changes_and_commits_once(spark, documents, scratch):
    rollup = token_rollup.TokenRollup(spark, str(scratch / "rollup"))
    assert rollup.totals().count() == 0
    counts = token_rollup.token_counts(documents, WORDS, "v1")
    assert rollup.commit("first", counts)
    assert not rollup.commit("first", counts)

    def totals():
        return {(r.source, r.lang, r.version): (r.documents, r.tokens) for r in rollup.totals().collect()}

    expected = {}
    for n, text in enumerate(TEXTS):
        key = (None if n % 5 == 0 else f"s{n % 2}", "en", "v1")
        documents_, tokens = expected.get(key, (0, 0))
        expected[key] = documents_ + 1, tokens + len(word_ids(text, 0)) - 1
    assert totals() == expected

    schema = "document long, source string, lang string, version string, tokens long"
    revised = spark.createDataFrame([(4, "new", "de", "v1", 100), (4, "new", "de", "v1", 90), (99, "new", None, "v1", 1)], schema)
    rollup.commit("second", revised, deleted=spark.createDataFrame([(13,), (4,), (13,), (1000,)], "document long"))
    for n in (4, 13):
        key = (f"s{n % 2}", "en", "v1")
        expected[key] = expected[key][0] - 1, expected[key][1] - len(word_ids(TEXTS[n], 0)) + 1
    assert totals() == expected | {("new", "de", "v1"): (1, 100), ("new", None, "v1"): (1, 1)}


def test_rollup_counts_documents_without_an_id(spark, scratch):
    rollup = token_rollup.TokenRollup(spark, str(scratch / "rollup"))
    schema = "document long, source string, lang string, version string, tokens long"
    for batch in ("one", "two", "two"):
        rows = [(None, "a", "en", "v", 5), (None, "a", "en", "v", 5), (None, "b", None, "v", 2), (1, "a", "en", "v", 1)]
        rollup.commit(batch, spark.createDataFrame(rows, schema))
    assert {(r.source, r.documents, r.tokens) for r in rollup.totals().collect()} == {("a", 5, 21), ("b", 2, 4)}
    empty = spark.createDataFrame([], schema)
    assert rollup.commit("nothing", empty, deleted=empty.select("document")) and rollup.totals().count() == 2
