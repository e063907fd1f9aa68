"""De-duplication, vector search and classifiers against brute force and held-out labels, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from salesmix.llm import inner_products, line_dedup, neighbours, quality, simhash, toxicity

RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choice("aeioulnrst") for _ in range(RANDOM.randrange(2, 8))) for _ in range(300)]


def sentence(n, chance=RANDOM):
    return " ".join(chance.choice(VOCABULARY) for _ in range(n))


def documents_with_copies():
    """Documents with exact copies, copies with a few changed words, shared lines and odd rows."""
    texts = ["\n".join(sentence(RANDOM.randrange(1, 30)) for _ in range(RANDOM.randrange(1, 6))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split(" ")
        for _ in range(RANDOM.randrange(3)):
            at = RANDOM.randrange(len(words))
            words[at:at + 1] = RANDOM.choice([[], ["changed"], [words[at], "added"]])
        texts.append(" ".join(words))
    template = sentence(14).split(" ")
    texts += [" ".join([*template[:6], f"slot{n}", *template[6:]]) for n in range(12)] + [" ".join(template)]
    return [*texts, None, "", " \n\t ", "One", "one ", texts[0], texts[0].upper(), "a b c d e " * 3000]


TEXTS = documents_with_copies()


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, "x", 1, "y") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, document string, lines int, node string").repartition(4)


def word_distance(a, b):
    """Edit distance over words by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def repeats_by_brute_force(texts, near=5, far=20):
    seen, expected = [], {}
    for n, text in enumerate(texts):
        expected[n] = []
        for number, line in enumerate((text or "").split("\n")):
            words = tuple(line.lower().split())
            if len(words) < 5:
                continue
            edits = (len(words) >= near) + (len(words) >= far)
            if any(words == s or abs(len(s) - len(words)) <= edits and word_distance(words, s) <= edits for s in seen):
                expected[n].append(number)
            seen.append(words)
    return expected


def test_repeated_lines_equal_brute_force(documents):
    assert {r.doc_id: r.repeated for r in line_dedup.repeated_lines(documents).collect()} == repeats_by_brute_force(TEXTS)
    kept = {r.doc_id: r for r in line_dedup.without_repeated_lines(documents).collect()}
    assert kept[0].text == TEXTS[0] and kept[0].document == "x" and len(TEXTS) - 3 not in kept


@pytest.mark.parametrize("near, far", [(5, 20), (10, 12)])
def test_lines_up_to_three_edits_apart(spark, near, far):
    """Lines of few different words, in which the places of edits are ambiguous, around the lengths where bounds change."""
    chance, lines = random.Random(far), []
    for n in range(160):
        words = [chance.choice("ab" if n % 2 else "abcdefgh") for _ in range(chance.choice([5, 6, 9, 10, 11, 12, 13, 18, 19, 20, 21, 22, 30, 45]))]
        lines.append(words)
        for _ in range(2):
            changed = list(words)
            for _ in range(chance.randrange(1, 4)):
                at = chance.choice([0, len(changed) - 1, chance.randrange(len(changed))])
                changed[at:at + 1] = chance.choice([[], [chance.choice("abz")], [changed[at], chance.choice("abz")], [chance.choice("abz"), changed[at]]])
            lines.append(changed)
    chance.shuffle(lines)
    texts = ["\n".join(" ".join(words) for words in lines[at:at + 7]) for at in range(0, len(lines), 7)]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), near_words=near, far_words=far)
    assert {r.doc_id: r.repeated for r in found.collect()} == repeats_by_brute_force(texts, near, far)


def test_only_lines_with_many_alike_are_compared_by_variants(spark, monkeypatch):
    """Made-up lines that 1 to 39 others resemble: all near ones are found, and variants are made of the larger groups only."""
    chance, lines, tables, keep = random.Random(5), [], {}, line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: tables.setdefault(purpose, keep(df, purpose)))
    sizes = [2, 3, line_dedup.FEW, line_dedup.FEW + 1, 40]
    for group, size in enumerate(sizes):
        words = [f"{group}{word}" for word in sentence(24, chance).split(" ")]
        for n in range(size):
            changed = list(words)
            for at in chance.sample([0, 1, 2, 3, 20, 21, 22, 23], n % 4):
                changed[at] = f"slot{chance.randrange(4)}"
            lines.append(changed)
    chance.shuffle(lines)
    texts = [" ".join(words) for words in lines]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.repeated for r in found.collect()} == repeats_by_brute_force(texts)
    made = {lines[r.document][10][0] for r in tables["line-variants"].select("document").distinct().collect()}
    assert made and made <= {str(group) for group, size in enumerate(sizes) if size > line_dedup.FEW}


def test_lines_of_an_empty_table(documents):
    assert line_dedup.repeated_lines(documents.limit(0)).count() == line_dedup.without_repeated_lines(documents.limit(0)).count() == 0


def test_short_lines_keep_a_document_whose_long_line_is_repeated(spark):
    notice = "this text may be copied by anyone who names its source"
    texts = [notice, f"{notice}\nred apples\n\ngreen pears", f" \n{notice}\n\u00a0"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(table).collect()}
    assert kept == {0: notice, 1: "red apples\n\ngreen pears"}


def shingle_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    labels = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    return labels


def test_near_duplicates_equal_brute_force(documents):
    prints = [shingle_print(t) for t in TEXTS]
    expected = {n: (f"{p:016x}", c) for n, (p, c) in enumerate(zip(prints, components(prints, 4), strict=True))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()} == expected


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 50)
    base = RANDOM.getrandbits(63)
    prints = sorted({base ^ 1 << RANDOM.randrange(63) ^ 1 << RANDOM.randrange(63) ^ 1 << RANDOM.randrange(63) for _ in range(300)})
    table = spark.createDataFrame(list(zip(prints, range(len(prints)), strict=True)), "fingerprint long, node long")
    labels = list(range(len(prints)))
    for row in simhash.near_links(table, 4).collect():
        low, high = sorted((labels[row.node], labels[row.other]))
        labels = [low if x == high else x for x in labels]
    assert labels == components(prints, 4)


@pytest.fixture(scope="module")
def vectors(spark):
    chance = np.random.default_rng(3)
    data = chance.normal(size=(400, 12)).round(2)
    data[50:80] = data[50]
    rows = [(n, v.tolist(), "clash") for n, v in enumerate(data)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(1000 + 10 * n, v, "clash") for n, v in enumerate(odd)]
    return data, spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies string")


def results(frame):
    found = {}
    for r in frame.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_nearest_vectors_with_copies_and_odd_rows(vectors):
    data, table = vectors
    found = results(neighbours.nearest(table, "id % 10 = 0", k=6))
    assert sorted(found) == list(range(0, 400, 10))
    for query, near in found.items():
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(400), distance)).tolist() if i != query][:6]
        assert [i for i, _ in near] == order and np.allclose([s for _, s in near], distance[order])


def test_most_neighbours_are_found_in_a_table_much_larger_than_the_window(spark, scratch):
    data = np.random.default_rng(4).normal(size=(10_000, 64))
    pq.write_table(pa.table({"vec_id": np.arange(len(data)), "embedding": data.tolist()}), scratch / "vectors.parquet")
    found = results(neighbours.nearest(spark.read.parquet(str(scratch / "vectors.parquet")), "id % 100 = 0", window=64))
    right = 0
    for query, near in found.items():
        distance = ((data - data[query]) ** 2).sum(axis=1)
        right += len({i for i, _ in near} & set(np.argsort(distance)[1:11].tolist()))
    assert len(found) == 100 and right >= 0.85 * 1000


def test_windows_hold_a_share_of_the_vectors_in_blocks_of_bounded_size():
    for total in (10, 100_000, 1_000_000, 50_000_000):
        size, beside = neighbours.blocks_beside(total, 4096, 0.05)
        assert size <= neighbours.LARGEST_BLOCK and size * (2 * beside + 1) >= 0.15 * total


def test_highest_products_equal_brute_force(vectors):
    data, table = vectors
    found = results(inner_products.top_products(table, "id % 10 = 0", k=4, block=64))
    whole = np.vstack([np.floor(256 * data).astype(int), np.zeros((1, 12), int)])
    ids = np.append(np.arange(400), 1020)
    assert sorted(found) == [*range(0, 400, 10), 1020]
    for query, best in found.items():
        score = whole @ whole[ids == query][0]
        order = [i for i in np.lexsort((ids, -score)).tolist() if ids[i] != query][:4]
        assert best == [(ids[i], score[i]) for i in order]


def test_large_products_are_exact(spark):
    data = np.random.default_rng(8).integers(-10**5, 10**5, size=(60, 8))
    data[7] = data[3] + [1, 0, 0, 0, 0, 0, 0, 0]  # scores that differ by less than doubles can tell apart
    table = spark.createDataFrame([(n, row) for n, row in enumerate(data.astype(float).tolist())], "vec_id long, embedding array<double>")
    found = results(inner_products.top_products(table, "id % 5 = 0", k=3, scale=1000, block=16))
    whole = (1000 * data).astype(object)
    for query, best in found.items():
        scores = whole @ whole[query]
        order = [i for i in sorted(range(60), key=lambda i: (-scores[i], i)) if i != query][:3]
        assert best == [(i, scores[i]) for i in order]
    assert len(found) == 12


def test_searches_of_empty_tables(vectors):
    none = vectors[1].limit(0)
    assert neighbours.nearest(none, "true").count() == inner_products.top_products(none, "true").count() == 0


def test_classifiers_on_texts_not_learnt_from(spark):
    """Toxic texts hold made-up marking words, bad ones are shouted or repeat themselves."""
    chance = random.Random(11)
    rows = []
    for n in range(600):
        words, toxic, good = sentence(chance.randrange(20, 120), chance).split(" "), n % 4 == 0, n % 3 != 0
        if toxic:
            for _ in range(4):
                words.insert(chance.randrange(len(words)), chance.choice(["zgrubbik", "wpozzkar", "mukkvex"]))
        text = " ".join(words)
        rows.append((n, text if good else text.upper().replace(" ", "!! "), int(toxic), int(good), "clash"))
    table = spark.createDataFrame([*rows, (900, None, 1, 1, ""), (901, "", 0, 0, ""), (902, "x", None, None, "")], "doc_id long, text string, toxic int, good int, score string")
    known, other = table.where("doc_id % 2 = 0"), table.where("doc_id % 2 = 1 or doc_id >= 900")
    for module, label in ((toxicity, "toxic"), (quality, "good")):
        scored = module.score(other if label == "good" else table, module.learn(known, label_column=label))
        right = [(r.score >= 0.5) == bool(r[label]) for r in scored.where("doc_id < 900").collect()]
        assert np.mean(right) > 0.97
        assert scored.where("score between 0 and 1").count() == scored.count()
        nothing = module.learn(known.limit(0), label_column=label)
        assert module.score(other, nothing).count() == other.count()


def test_short_marking_words_are_found_among_short_common_words():
    """Toxic texts are rare and hold two short words, made up for the test."""
    chance = random.Random(12)
    common = "in en the of and to a".split(" ")
    rare = ["".join(chance.choice("aeioulnrst") for _ in range(chance.randrange(3, 12))) for _ in range(5000)]
    texts, labels = [], np.array([int(n % 10 == 0) for n in range(1600)])
    for toxic in labels:
        words = [chance.choice(chance.choice([common, rare])) for _ in range(chance.randrange(40, 240))]
        for _ in range(2 * toxic):
            words.insert(chance.randrange(len(words)), chance.choice(["mukve", "zgrub", "wpozk", "kvibb", "dzopf"]))
        texts.append(" ".join(words))
    model = toxicity.fit(pa.array(texts[:800]), labels[:800])
    found = toxicity.Windows(*model.key()).total(pa.array(texts[800:])) >= model.threshold
    assert found[labels[800:] == 1].mean() > 0.95 and found[labels[800:] == 0].mean() < 0.05


def test_evidence_of_a_text_is_the_sum_over_its_words_however_long():
    """The marking word, made up for the test, also stands behind the first letters of a very long word."""
    chance = random.Random(13)
    texts = [sentence(60, chance) + (" mukkvexil" + "q" * chance.randrange(3)) * (2 * (n % 3 == 0)) for n in range(300)]
    labels = np.array([int(n % 3 == 0) for n in range(300)])
    texts[0] += " " + "ab" * 32 + "mukkvexil"
    model = toxicity.fit(pa.array(texts), labels)
    windows = toxicity.Windows(*model.key())
    odd = [None, "", " \n ", "mukkvexil " * 3, "ab" * 32 + "mukkvexil", "mukkvexil " * 20_000, *texts[:9]]
    found = windows.total(pa.array(odd))
    for text, total in zip(odd, found, strict=True):
        pieces = [w[i:i + 64] for w in (text or "").lower().split() for i in range(0, len(w), 64)]
        assert np.isclose(total, sum(model.weights[windows.case(toxicity.window(p))] for p in pieces))
    assert found[0] == found[1] == found[2] == 0 and found[4] > 0 and found[5] > model.threshold
