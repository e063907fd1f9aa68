"""Removing repeated lines from documents, also lines that differ by a word or two.

Lines are compared as sequences of lower-case words.  Leaving out words of a line in every possible way, up to the number
of edits it is allowed, gives its deletion neighbourhood; lines that few edits (words replaced, added or left out) turn
into one another share a variant.  Variants are joined as hashed keys, and each pair found is then compared word by word.

Four things keep the join small without losing a pair.  Equal lines count as one, by a 128-bit digest.  Edits can't touch
all parts of a line if it has one part more than edits, so only lines that share a part with another line are looked at.
Where few lines share a part, they are compared with each other directly, and only lines that share one with many make
variants.  And the first edit between two lines is where their words first differ, the last one where they last differ, so words are
only left out where the words before them, or those after them, go on differently in another line.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmix.llm.storage import stored, unused
from salesmix.llm.tokens import steps

#: Base of the hash of a sequence of words, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))

#: So many words at either end of a line are always left out: too many lines begin or end alike to look up how they go on.
ENDS = 3

#: Lines are compared one by one with those that share a part with them, where no more than so many lines share it.
FEW = 16


class Bound(NamedTuple):
    """How many edits a line may be away from an earlier one: one from ``near`` words on, two from ``far`` words on."""

    near: int
    far: int

    def edits(self, words: int) -> int:
        return (words >= self.near) + (words >= self.far)


@lru_cache(maxsize=4096)
def _part_places(words: int, bound: Bound) -> list[tuple[int, int, int]]:
    """Where the parts of a line of so many words begin and end, and which kind of part each is (0: first, 1: last, 2: middle).

    They follow from the length of the shorter line of a pair, so those for slightly shorter lines are added.  Their sizes
    are rounded, so most of these are the same.
    """
    sizes = set()
    for shorter in range(max(2, words - 2), words + 1):
        edits = bound.edits(shorter + 2)
        if edits:
            size = max(1, shorter // 2 if edits == 1 else (shorter - 1) // 3)
            step = max(0, size.bit_length() - 3)
            sizes.add((edits, size >> step << step))
    places = set()
    for edits, size in sizes:
        places |= {(0, size, 0), (max(0, words - size), words, 1)}
        if edits == 2:  # the part between may have moved by a word
            places |= {(at, at + size, 2) for at in (size, size + 1)}
    return sorted(places)


def shared_parts(words: list[str], bound: Bound) -> list[int]:
    """Hashes of parts of a line, of which it shares one at least with any line that is few enough edits away."""
    digest = xxhash.xxh3_64_intdigest
    return list({digest(" ".join(words[start:end]), kind) >> 1 for start, end, kind in _part_places(len(words), bound)})


def _digest(words: str) -> tuple[int, int]:
    """The 128-bit digest of a line's words as two signed numbers."""
    return struct.unpack("<qq", xxhash.xxh3_128_digest(words))


def line_keys(documents: DataFrame, id_column: str, text_column: str, least_words: int, bound: Bound) -> DataFrame:
    """A row per line of ``least_words`` words or more: document, line, its digest (high, low) and hashes of
    the parts that it may share with near lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            for part in steps(batch, text_column):
                rows, numbers, digests, shared = [], [], [], []
                for row, text in enumerate(part.column(text_column).to_pylist()):
                    for number, line in enumerate((text or "").split("\n")):
                        words = line.lower().split()
                        if len(words) >= least_words:
                            rows.append(row)
                            numbers.append(number)
                            digests.append(digest(" ".join(words)))
                            shared.append(shared_parts(words, bound))
                high, low = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(high), pa.array(low), pa.array(shared, pa.list_(pa.int64()))],
                    ["document", "line", "high", "low", "parts"],
                )

    id_type = dict(documents.dtypes)[id_column]
    return documents.select(id_column, text_column).mapInArrow(
        run, f"document {id_type}, line int, high long, low long, parts array<long>"
    )


def _sums(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, and of the first 0, 1, 2 and more of them together."""
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    power = np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, BASE, dtype=np.uint64)))
    return hashes, np.append(np.uint64(0), np.cumsum(hashes * power))


def continuations(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How a line goes on after its first words, and before its last ones: a hash of those words, one of the next word (0
    at the end of the line), and where that one stands (as -1 - place for words before the last ones)."""
    keys, following, places, n = [], [], [], len(words)
    for side, own in enumerate((words, words[::-1])):
        hashes, sums = _sums(own)
        at = np.arange(ENDS, n + 1)
        keys.append(sums[ENDS:] * np.uint64(2) + np.uint64(side))
        following.append(np.append(hashes[ENDS:] >> np.uint64(33) | np.uint64(1), np.uint64(0))[:len(at)])
        places.append(at - n if side else at)
    return tuple(np.concatenate(x).astype(np.int64) for x in (keys, following, places))


def variants(words: list[str], places: list[int], edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the line without up to ``edits`` words, where ``places`` (as in ``continuations``) and the ends of the
    line allow it, and how many words are left before the first and the second gap (-1: no such gap)."""
    n, sums = len(words), _sums(words)[1]
    starts = {*range(min(ENDS, n)), *(p for p in places if 0 <= p < n)}
    gaps = {(i, n) for i in starts}
    if edits == 2:
        ends = {*range(max(0, n - ENDS), n), *(-1 - p for p in places if -n <= p < 0)}
        gaps |= {(j, n) for j in ends} | {(i, i + 1) for i in starts if i + 1 < n} | {(i, j) for i in starts for j in ends if i < j}
    first, second = np.array([(n, n), *sorted(gaps)]).T
    after_first, after_second = np.minimum(first + 1, n), np.minimum(second + 1, n)
    left = sums[first] + (sums[second] - sums[after_first]) * INVERSE + (sums[n] - sums[after_second]) * INVERSE * INVERSE
    return left.view(np.int64), np.where(first < n, first, -1), np.where(second < n, second - 1, -1)


def few_edits_apart(a: list[str], b: list[str], edits: int) -> bool:
    """Whether replacing, adding or leaving out at most so many words turns ``a`` to ``b``."""
    if abs(len(a) - len(b)) > edits:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    a, b = a[same:], b[same:]
    if not a or not b or not edits:
        return len(a) + len(b) <= edits
    return any(few_edits_apart(x, y, edits - 1) for x, y in ((a[1:], b[1:]), (a[1:], b), (a, b[1:])))


def _pairs_by_variants(lines: DataFrame, id_type: str, bound: Bound) -> DataFrame:
    """Pairs (place, other) of lines and earlier ones that share a variant.  Any line with an earlier one few enough edits
    away is in a pair with such a one."""
    def per_line(make: Callable[[dict], tuple[np.ndarray, ...]], *names: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Rows of the columns ``names`` that ``make`` gives for each line, with its document and line number."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in steps(batch, "words", 1_000_000):
                    made = [make(row) for row in part.drop_columns(["document"]).to_pylist()]
                    if made:
                        at = pa.array(np.repeat(np.arange(len(made)), [len(columns[0]) for columns in made]))
                        columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*made, strict=True)]
                        yield pa.RecordBatch.from_arrays([*columns, *(part.column(c).take(at) for c in ("document", "line"))], [*names, "document", "line"])
        return run

    ways = lines.select("document", "line", "words").mapInArrow(
        per_line(lambda row: continuations(row["words"].split(" ")), "key", "following", "at"), f"key long, following long, at long, document {id_type}, line int"
    )
    forks = ways.groupBy("key").agg(F.min("following").alias("least"), F.max("following").alias("most")).where("least < most").select("key")
    places = ways.where("following != 0").join(forks, "key").groupBy("document", "line").agg(F.collect_list("at").alias("places"))

    def make(row: dict) -> tuple[np.ndarray, ...]:
        words = row["words"].split(" ")
        found = variants(words, row["places"] or [], bound.edits(len(words) + 2))
        return *found, np.full(len(found[0]), bound.edits(len(words)))

    made = stored(
        lines.select("document", "line", "words").join(places, ["document", "line"], "left").mapInArrow(
            per_line(make, "variant", "first", "second", "edits"), f"variant long, first long, second long, edits long, document {id_type}, line int"
        ), "line-variants",
    )
    equal = made.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    # Two lines with an equal variant are as many edits apart, at most, as they have gaps, counting those at the same place
    # once.  So a line needs comparing only with the earliest of those that share some of its gaps and have few others.
    gaps = "int(first >= 0) + int(second >= 0)"
    subsets = F.expr(f"""array_distinct(array(
        struct(-1L as one, -1L as two, 0 as shared), struct(first as one, -1L as two, int(first >= 0) as shared),
        struct(second as one, -1L as two, int(second >= 0) as shared), struct(first as one, second as two, {gaps} as shared)))""")
    joined = made.join(equal, "variant").select("variant", "edits", F.expr(gaps).alias("gaps"), F.struct("document", "line").alias("place"), F.explode(subsets).alias("of"))
    sharing_gaps = stored(joined.select("variant", "gaps", "place", "of.one", "of.two", (F.col("edits") - F.col("gaps") + F.col("of.shared")).alias("most")), "equal-variants")
    key = ["variant", "one", "two"]
    first = sharing_gaps.groupBy(key).agg(*(F.min(F.when(F.col("gaps") <= n, F.col("place"))).alias(f"first_{n}") for n in range(3)))
    other = F.when(F.col("most") >= 2, F.col("first_2")).when(F.col("most") == 1, F.col("first_1")).when(F.col("most") == 0, F.col("first_0"))
    return sharing_gaps.join(first, key).select("place", other.alias("other")).where("other < place")


def _near_lines(documents: DataFrame, distinct: DataFrame, id_column: str, text_column: str, bound: Bound) -> DataFrame:
    """Digests (high, low) of the distinct lines that have an earlier line few enough edits away.

    Two such lines share a part.  Either few lines share it, and they are compared directly, or both lines are crowded.
    """
    keys = distinct.select("place", "high", "low", F.explode("parts").alias("part"))
    shared = keys.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    sharing = stored(keys.join(shared.hint("shuffle_hash"), "part"), "shared-parts")
    by_line = sharing.groupBy("place", "high", "low").agg((F.max("n") > FEW).alias("crowded"))
    # One row per document for its lines (at most as many as it has), so its text is joined once.
    wanted = by_line.groupBy(F.col("place.document").alias("document")).agg(F.collect_list(F.struct("place.line", "high", "low", "crowded")).alias("wanted"))
    texts = documents.select(F.col(id_column).alias("document"), F.col(text_column).alias("text")).join(wanted.hint("shuffle_hash"), "document")
    id_type = dict(documents.dtypes)[id_column]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                rows, out = [], []
                for row, (text, lines) in enumerate(zip(part.column("text").to_pylist(), part.column("wanted").to_pylist(), strict=True)):
                    split = (text or "").split("\n")
                    for line in lines:
                        words = " ".join(split[line["line"]].lower().split()) if line["line"] < len(split) else ""
                        if _digest(words) == (line["high"], line["low"]):  # else it is a line of another text under this id
                            rows.append(row)
                            out.append(line | {"words": words})
                columns = pa.RecordBatch.from_pylist(out, schema=picked)
                yield pa.RecordBatch.from_arrays([part.column("document").take(pa.array(rows, pa.int64())), *columns.columns], ["document", *picked.names])

    picked = pa.schema([("line", pa.int32()), ("high", pa.int64()), ("low", pa.int64()), ("crowded", pa.bool_()), ("words", pa.string())])
    lines = stored(texts.mapInArrow(pick, f"document {id_type}, line int, high long, low long, crowded boolean, words string"), "near-lines")

    together = sharing.where(F.col("n") <= FEW).groupBy("part").agg(F.collect_list("place").alias("places"))
    few = together.select(F.explode("places").alias("place"), "places").select("place", F.explode("places").alias("other")).where("other < place")
    pairs = few.unionByName(_pairs_by_variants(lines.where("crowded"), id_type, bound)).distinct()

    own = lines.select(F.struct("document", "line").alias("place"), "high", "low", "words")
    both = pairs.join(own, "place").join(own.select(F.col("place").alias("other"), F.col("words").alias("other_words")), "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, others = ([w.split(" ") for w in batch.column(c).to_pylist()] for c in ("words", "other_words"))
            near = [few_edits_apart(a, b, bound.edits(len(a))) for a, b in zip(words, others, strict=True)]
            yield batch.select(["high", "low"]).filter(pa.array(near, pa.bool_()))

    return both.select("high", "low", "words", "other_words").mapInArrow(compare, "high long, low long").distinct()


def repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 5, near_words: int = 5, far_words: int = 20,
) -> DataFrame:
    """Which lines of each document repeat an earlier line of any document.

    Lines are in the order of documents and then of their places.  A line repeats an earlier one if their words are
    equal in lower case or few edits of a word apart: at most one if the later line has ``near_words`` words or more, two
    if it has ``far_words`` or more.  Lines of fewer than ``least_words`` words are not compared.  Returns a row per document: the id column, n_lines (lines long
    enough to be compared) and repeated (their numbers from 0, ascending).  Missing and empty texts have no lines.
    Documents without an id count as having none either.  Rows that share an id count as one document with all their
    lines, in which a line that stands at the same place in several of them repeats none.
    """
    bound = Bound(near_words, far_words)
    known_documents = documents.where(F.col(id_column).isNotNull())
    lines = stored(line_keys(known_documents, id_column, text_column, least_words, bound), "line-keys")
    place = F.struct("document", "line")
    distinct = stored(
        lines.groupBy("high", "low").agg(F.min(place).alias("place"), F.any_value("parts").alias("parts"), F.count("*").alias("copies")),
        "distinct-lines",
    )
    near = _near_lines(documents, distinct, id_column, text_column, bound)
    copied = distinct.where("copies > 1").select("high", "low", "place", F.lit(False).alias("near"))
    # Stored apart, so that the join with all lines is alone in its stage and Spark can split a very frequent line.
    known = stored(
        copied.unionByName(near.withColumn("near", F.lit(True)), allowMissingColumns=True).groupBy("high", "low").agg(F.min("place").alias("place"), F.max("near").alias("near")),
        "known-lines",
    )
    repeated = lines.select("document", "line", "high", "low").join(known.hint("shuffle_hash"), ["high", "low"], "left").select(
        "document", "line", F.coalesce(F.col("near") | (place != F.col("place")), F.lit(False)).alias("repeats")
    )
    found = repeated.groupBy("document").agg(
        F.count("*").alias("n_lines"), F.sort_array(F.collect_set(F.when(F.col("repeats"), F.col("line")))).alias("repeated")
    )
    return documents.select(F.col(id_column)).join(found.withColumnRenamed("document", id_column), id_column, "left").select(
        id_column, F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated")
    )


def without_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 5, near_words: int = 5, far_words: int = 20,
) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones, with the same columns.

    A document goes if nothing but blank lines is left of it.  Shorter lines than those compared count as its own.  Ids
    must be unique.
    """
    found = repeated_lines(documents, id_column, text_column, least_words, near_words, far_words)
    document, lines = unused(documents, "document"), unused(documents, "lines")
    found = found.where("size(repeated) > 0").select(F.col(id_column).alias(document), F.col("repeated").alias(lines))
    joined = documents.join(found, F.col(id_column) == F.col(document), "left")
    text = F.expr(f"array_join(filter(split(`{text_column}`, '\\n'), (line, at) -> not array_contains({lines}, at)), '\\n')")
    shorter = joined.withColumn(text_column, F.when(F.col(lines).isNull(), F.col(text_column)).otherwise(text))
    return shorter.where(F.col(lines).isNull() | F.col(text_column).rlike(r"(?U)\S")).select(documents.columns)
