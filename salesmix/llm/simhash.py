"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Two 64-bit fingerprints with at most ``radius`` different bits agree in whole on some of the blocks that the bits are
divided into, so only fingerprints that share such blocks are compared.  Within a group that shares them, the
fingerprints lie as bit planes: one machine word holds the same bit of 64 fingerprints.  A fingerprint is compared
with 64 others at a time: each plane adds its differences to counters that are themselves bit planes, with
carry-save additions, and words in which all 64 have exceeded the radius are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.components import smallest_member
from salesmix.llm.storage import stored
from salesmix.llm.tokens import steps

SEED = 42

#: Fingerprints of a group that are compared in one place; a larger group is dealt out in pairs of such tiles.
TILE = 4096

#: Comparisons (of a fingerprint with 64 others) in memory at once.
AT_ONCE = 1 << 17

#: Planes added between two looks at which words can be given up.
STRIDE = 8


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of the shingles of ``words`` words; zero without a word.

    Words are what white space separates, with A-Z in lower case.  A text of fewer words is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(parts))
    bounds = zip(starts[:len(parts) - span + 1].tolist(), ends[span - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in bounds], dtype="<u8")
    count = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and fingerprint (its 64 bits as a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text_column):
                found = np.array([fingerprint(t, words) for t in part.column(text_column).to_pylist()], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(found.view(np.int64))], [id_column, "fingerprint"])

    id_type = dict(documents.dtypes)[id_column]
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {id_type}, fingerprint long")


def near_words(prints: np.ndarray, group_starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare all fingerprints within each group.

    ``prints`` holds the groups one after another.  Yields arrays of positions i and of positions j of the first of
    64 fingerprints, with a word whose bit k is set if fingerprint j + k is within ``radius`` of fingerprint i.
    """
    sizes = np.diff(np.append(group_starts, len(prints)))
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(prints)) - group_starts[group]
    word_of = first_word[group] + place // 64
    word_starts = np.flatnonzero(np.diff(word_of, prepend=-1))
    bit = np.uint64(1) << (place % 64).astype(np.uint64)
    planes = np.stack([np.bitwise_or.reduceat(np.where(prints >> np.uint64(b) & np.uint64(1), bit, np.uint64(0)), word_starts) for b in range(64)])
    present = np.bitwise_or.reduceat(bit, word_starts)
    # Each fingerprint meets the word it lies in and the later ones of its group.
    meets = words[group] - place // 64
    last = np.cumsum(meets)
    for lower in range(0, int(last[-1]), AT_ONCE):
        turn = np.arange(lower, min(lower + AT_ONCE, int(last[-1])))
        i = np.searchsorted(last, turn, side="right")
        word = word_of[i] + turn - (last[i] - meets[i])
        ones = twos = fours = over = np.zeros(len(turn), dtype=np.uint64)
        for first in range(0, 64, STRIDE):
            for b in range(first, first + STRIDE):
                differs = planes[b][word] ^ (np.uint64(0) - (prints[i] >> np.uint64(b) & np.uint64(1)))
                carry = ones & differs
                ones = ones ^ differs
                more = twos & carry
                twos = twos ^ carry
                over = over | fours & more
                fours = fours ^ more
            above = over  # counts over the radius, in every lane
            for count in range(radius + 1, 8):
                above = above | (ones if count & 1 else ~ones) & (twos if count & 2 else ~twos) & (fours if count & 4 else ~fours)
            near = ~above & present[word]
            going = near != 0
            i, word, ones, twos, fours, over, near = (x[going] for x in (i, word, ones, twos, fours, over, near))
        yield i, word_starts[word], near


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest labels after joining positions i and j, over and over until all agree."""
    while True:
        least = np.minimum(labels[i], labels[j])
        new = labels.copy()
        for at in (i, j, labels[i], labels[j]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def groups_joined(prints: np.ndarray, group_starts: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first position in its group that links reach."""
    labels = np.arange(len(prints))
    lanes = np.arange(64, dtype=np.uint64)
    for i, start, near in near_words(prints, group_starts, radius):
        row, lane = np.nonzero(near[:, None] >> lanes & np.uint64(1))
        labels = _joined(labels, i[row], start[row] + lane)
    return labels


def near_links(distinct: DataFrame, radius: int, blocks: int = 6) -> DataFrame:
    """Links that connect all fingerprints within ``radius`` different bits: columns node and other.

    ``distinct`` has a fingerprint and a node for each.  With more blocks than the radius, ``blocks - radius`` blocks
    of a near pair agree.  Groups that share them are compared in whole; what leaves a group is one link per
    fingerprint at most.
    """
    if not 0 <= radius < min(blocks, 8):
        raise ValueError("the radius must be below the number of blocks and below 8")
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.explode(F.array(*[F.struct(F.lit(n).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)]))
    keyed = distinct.select("fingerprint", "node", shared.alias("key")).select("fingerprint", "node", "key.choice", "key.bits")
    crowded = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    # A fingerprint of a large group takes part in every pair of tiles that its own tile belongs to.
    dealt = (
        keyed.join(crowded, ["choice", "bits"])
        .withColumn("tiles", tiles)
        .withColumn("own", F.pmod(F.xxhash64("fingerprint", "choice"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "node")
    )
    key = ["choice", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compare(table: pa.Table) -> pa.RecordBatch:
            columns = [table.column(k).to_numpy() for k in key]
            changes = np.any([np.diff(c) != 0 for c in columns], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            prints, nodes = table.column("fingerprint").to_numpy().view(np.uint64), table.column("node").to_numpy()
            labels = groups_joined(prints, starts, radius)
            linked = labels != np.arange(len(labels))
            return pa.RecordBatch.from_pydict({"node": nodes[linked], "other": nodes[labels[linked]]})

        for batch in batches:
            if not len(batch):
                continue
            # The batch's last group may go on in the next batch.
            last = np.all([batch.column(k).to_numpy() == batch.column(k)[-1].as_py() for k in key], axis=0)
            cut = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
            if cut:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            elif held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in key):
                yield compare(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield compare(pa.Table.from_batches(held))

    return dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "node long, other long")


def near_duplicates(
    documents: DataFrame, words: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their fingerprints (of shingles of ``words`` words) differ in at most ``radius`` bits,
    and groups are what links connect.  Returns a row per document: the id column (a whole number), fingerprint (16
    hexadecimal digits) and component_id, the smallest id that links reach, which may be its own.  Texts without
    words, also missing ones, have fingerprint zero and are linked like others.
    """
    every = stored(fingerprints(documents, words, id_column, text_column), "fingerprints")
    distinct = stored(every.groupBy("fingerprint").agg(F.min(id_column).cast("long").alias("node")), "distinct-fingerprints")
    links = near_links(distinct.where("node is not null"), radius)
    least = smallest_member(links, "node", "other")
    component = distinct.join(least, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return every.join(component, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
