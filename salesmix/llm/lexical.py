"""Ranked lexical search: the documents that fit a query text best, by the terms they share.

A document is a vector with a coordinate for each query term it holds, its impact, and the score is the inner product
with the weights of the query's terms.  Vectors are ordered by length and looked at in buckets, long ones first:

- by Cauchy-Schwarz no product exceeds that of the lengths, so a bucket of vectors too short for the scores found so far
  is left out whole;
- inside a bucket, a result needs one of the query's heaviest terms as soon as the others together can't reach those
  scores any more, and what it has of these coordinates plus the lengths of what remains bounds its score;
- what is left is scored exactly in whole numbers.

Queries are looked up in blocks of bounded size; each block reads the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmix.llm.storage import stored
from salesmix.llm.tokens import steps

#: Queries of a block, and different terms after which a block is closed.
BLOCK_QUERIES, BLOCK_TERMS = 1000, 200_000

#: Vectors of a bucket.
BUCKET = 2048

#: Makes ASCII letters lower-case and other ASCII characters but digits blank; the bytes of all others stay.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

VECTOR = "document {}, length double, terms array<int>, impacts array<long>"


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Queries:
    """The queries of a block: ids, and per query the numbers and weights of its terms by descending weight."""

    def __init__(self, ids: list, counted: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray) -> None:
        self.ids, self.size, self.terms, self.weights = ids, len(weight), [], []
        for numbers, times in counted:
            value = weight[numbers] * times
            order = np.argsort(-value, kind="stable")
            self.terms.append(numbers[order])
            self.weights.append(value[order])
        squares = [np.cumsum((w.astype(float) ** 2)[::-1])[::-1] for w in self.weights]
        self.rest = [np.sqrt(np.append(s, 0.0)) for s in squares]  # length of the query from each term on


class Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.length = rows.column("length").to_numpy()
        held = rows.column("terms")
        self.starts = held.offsets.to_numpy() - held.offsets[0].as_py()
        self.terms, self.impacts = held.flatten().to_numpy(), rows.column("impacts").flatten().to_numpy()
        order = np.argsort(self.terms, kind="stable")
        self.sorted, self.by_term = self.terms[order], self.impacts[order]
        self.rows = np.repeat(np.arange(len(self.length)), np.diff(self.starts))[order]

    def possible(self, terms: np.ndarray, weights: np.ndarray, rest: np.ndarray, floor: float) -> np.ndarray:
        """Rows whose score can reach ``floor``."""
        slack = 1 - 1e-9  # for rounding
        needed = int(np.argmax(rest * self.length[0] < floor * slack))  # 0 if no term is needed
        if not needed:
            return np.flatnonzero(rest[0] * self.length >= floor * slack)
        partial, squares, met = np.zeros(len(self.length)), self.length ** 2, np.zeros(len(self.length), dtype=bool)
        first, last = (np.searchsorted(self.sorted, terms[:needed], side=side) for side in ("left", "right"))
        for a, b, weight in zip(first.tolist(), last.tolist(), weights[:needed].tolist(), strict=True):
            rows, impacts = self.rows[a:b], self.by_term[a:b].astype(float)
            partial[rows] += weight * impacts
            squares[rows] -= impacts ** 2
            met[rows] = True
        rows = np.flatnonzero(met)
        remaining = np.sqrt(np.maximum(squares[rows], 0) + 1e-9 * self.length[rows] ** 2)
        return rows[partial[rows] + rest[needed] * remaining >= floor * slack]

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``, given the weight of every term."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        sums = np.append(0, np.cumsum(weight_of[self.terms[at]] * self.impacts[at]))
        return sums[ends] - sums[ends - sizes]


def best_in(batches: Iterator[pa.RecordBatch], queries: Queries, floors: np.ndarray, k: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Query number, document and score of the ``k`` best documents of each query among ``batches``.

    Vectors come by descending length.  ``floors`` has a score above 0 for each query that its results reach.
    """
    floors = floors.copy()
    found: list[tuple[np.ndarray, pa.Array]] = [(np.zeros(0, np.int64), None)] * len(floors)
    weight_of = np.zeros(queries.size, dtype=np.int64)
    for batch in batches:
        for start in range(0, len(batch), BUCKET):
            rows = batch.slice(start, BUCKET)
            reach = np.array([rest[0] for rest in queries.rest]) * rows.column("length")[0].as_py()
            open_queries = np.flatnonzero(reach * (1 + 1e-9) >= floors).tolist()
            if not open_queries:
                continue
            bucket = Bucket(rows)
            for query in open_queries:
                own, weights = queries.terms[query], queries.weights[query]
                near = bucket.possible(own, weights, queries.rest[query], float(floors[query]))
                if not len(near):
                    continue
                weight_of[own] = weights
                scores = bucket.scores(near, weight_of)
                weight_of[own] = 0
                good = scores >= floors[query]
                if not good.any():
                    continue
                before, documents = found[query]
                scores, more = np.concatenate([before, scores[good]]), rows.column("document").take(pa.array(near[good]))
                documents = more if documents is None else pa.concat_arrays([documents, more])
                order = pa.RecordBatch.from_arrays([pa.array(-scores), documents], ["score", "document"]).sort_by([("score", "ascending"), ("document", "ascending")])
                best = order.slice(0, k)
                found[query] = -best.column("score").to_numpy(), best.column("document")
                if len(best) == k:
                    floors[query] = max(floors[query], found[query][0][-1])
    some = [(q, documents, scores) for q, (scores, documents) in enumerate(found) if len(scores)]
    if not some:
        return np.zeros(0, np.int64), None, np.zeros(0, np.int64)
    numbers = np.repeat([q for q, _, _ in some], [len(s) for _, _, s in some])
    return numbers, pa.concat_arrays([d for _, d, _ in some]), np.concatenate([s for _, _, s in some])


def _blocks(items: DataFrame, item_id: str, item_text: str) -> Iterator[tuple[list, list[list[bytes]], dict[bytes, int]]]:
    """Ids and terms of the queries of each block, and the number of each different term."""
    ids, texts, numbers = [], [], {}
    for row in items.select(item_id, item_text).distinct().toLocalIterator():
        ids.append(row[0])
        texts.append(terms(row[1]))
        for term in texts[-1]:
            numbers.setdefault(term, len(numbers))
        if len(ids) >= BLOCK_QUERIES or len(numbers) >= BLOCK_TERMS:
            yield ids, texts, numbers
            ids, texts, numbers = [], [], {}
    if ids:
        yield ids, texts, numbers


def _search(documents: DataFrame, block: tuple[list, list[list[bytes]], dict[bytes, int]], id_column: str, text_column: str, item_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each query of a block within every task: item, document and score."""
    ids, texts, numbers = block
    id_type = dict(documents.dtypes)[id_column]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, text_column):
                total, held, often = [], [], []
                for text in part.column(text_column).to_pylist():
                    words = terms(text)
                    known = np.array([n for w in words if (n := numbers.get(w)) is not None], dtype=np.int32)
                    different, times = np.unique(known, return_counts=True)
                    total.append(len(words))
                    held.append(different)
                    often.append(times.astype(np.int32))
                columns = [part.column(id_column), pa.array(total, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(often, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["document", "n", "terms", "times"])

    rows = documents.select(id_column, F.col(text_column).cast("string").alias(text_column))
    counted = stored(rows.mapInArrow(count, f"document {id_type}, n long, terms array<int>, times array<int>").where("n > 0"), "document-terms")
    n_documents, n_terms = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():  # one per term of the block
        holding[row[0]] = row[1]
    weight = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)
    counts = [np.unique(np.array([numbers[t] for t in text], dtype=np.int64), return_counts=True) for text in texts]
    queries = Queries(ids, counts, weight)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, often = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
            norm = 75 + (25 * n_documents * batch.column("n").to_numpy()) // n_terms
            ends = held.offsets.to_numpy() - held.offsets[0].as_py()
            impacts = 1_000_000_000 * often // (1000 * often + 12 * np.repeat(norm, np.diff(ends)))
            sums = np.append(0, np.cumsum(impacts ** 2))
            length = np.sqrt((sums[ends[1:]] - sums[ends[:-1]]).astype(float))
            flat = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impacts))
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(length), held, flat], ["document", "length", "terms", "impacts"])

    vectors = counted.where("size(terms) > 0").mapInArrow(measure, VECTOR.format(id_type))
    found_type = f"query int, document {id_type}, score long"

    def searching(floors: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            numbers, documents, scores = best_in(batches, queries, floors, k)
            if len(numbers):
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), documents, pa.array(scores)], ["query", "document", "score"])

        return run

    longest = [F.desc("length"), F.col("document")]
    first = vectors.orderBy(*longest).limit(BUCKET).mapInArrow(searching(np.ones(len(ids), dtype=np.int64)), found_type)
    floors = np.ones(len(ids), dtype=np.int64)
    for row in first.groupBy("query").agg(F.min("score"), F.count("*")).where(F.col("count(1)") == k).collect():  # one per query of the block
        floors[row[0]] = row[1]
    found = vectors.repartitionByRange(*longest).sortWithinPartitions(*longest).mapInArrow(searching(floors), found_type)
    names = documents.sparkSession.createDataFrame(list(enumerate(ids)), f"query int, item {item_type}")
    return stored(found.join(F.broadcast(names), "query").select("query", "item", "document", "score"), "lexical-results")  # names: of one block


def ranked_search(
    documents: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each row of ``items`` best: the item's id, rank (from 1), the document's id and score.

    Terms are runs of letters, digits and characters beyond ASCII; only ASCII letters are lower-cased.  With N documents
    that have terms, L terms in all of them, n in one and df documents that hold a term, its weight is
    floor(1000 ln((2N + 2) / (2 df + 1))), and tf occurrences in a document have an impact of
    10^9 tf div (1000 tf + 12 (75 + 25 n N div L)).  The score sums weight times impact over the item's terms, repeats
    included; documents that share no term are no result.  Equal scores go by the document's id, a missing one last.

    Repeated rows of ``documents`` count each; repeated rows of ``items`` count once, and different texts under one item
    id are ranked apart.  Missing texts and those without terms find nothing and are not found.
    """
    item_type, id_type = dict(items.dtypes)[item_id], dict(documents.dtypes)[id_column]
    found = documents.sparkSession.createDataFrame([], f"block int, query int, item {item_type}, document {id_type}, score long")
    for number, block in enumerate(_blocks(items, item_id, item_text)):
        found = found.unionByName(_search(documents, block, id_column, text_column, item_type, k).withColumn("block", F.lit(number)))
    place = F.row_number().over(Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("document")))
    best = found.withColumn("rank", place).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_id), "rank", F.col("document").alias(id_column), "score")
