"""Packing documents into fixed-size training sequences with almost no padding and few cuts.

A document's ids beyond whole windows form one rest, shorter than a window.  Which rests share a window is decided
on the histogram of their lengths: all combinations of at most two different lengths, each used a few times, that
fill a window exactly are listed; non-negative least squares finds how often to use each so that together they match
the histogram; and the counts are rounded to what the histogram holds.  Rests left over are laid end to end, longest
first, and cut where a window ends.

Each task packs the documents that it reads, in blocks of bounded size, so no text or id is shuffled and memory
doesn't grow with the input.  Only the last window of a block can have padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmix.llm.tokens import steps, word_tokenizer

#: Most uses of one length within a combination.
MOST_REPEATS = 6

#: Rounds of the least-squares solver.
ROUNDS = 300


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Rows (a, m, b, n): m rests of length a and n of length b fill a window.  n is 0 if one length is enough."""
    present = np.flatnonzero(counts)
    found = []
    for m in range(1, MOST_REPEATS + 1):
        rest = window - m * present
        alone = present[rest == 0]
        found.append(np.stack([alone, np.full_like(alone, m), alone, np.zeros_like(alone)], axis=1))
        for n in range(1, MOST_REPEATS + 1):
            fits = (rest > 0) & (rest % n == 0)
            a, b = present[fits], rest[fits] // n
            both = (a < b) & (b < len(counts))
            a, b = a[both], b[both]
            a, b = a[counts[b] > 0], b[counts[b] > 0]
            found.append(np.stack([a, np.full_like(a, m), b, np.full_like(a, n)], axis=1))
    return np.concatenate(found)


def repeat_counts(options: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram, then rounding."""
    a, m, b, n = options.T
    target = counts.astype(float)

    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(a, m * x, len(counts)) + np.bincount(b, n * x, len(counts))

    # A bound of the largest eigenvalue gives a safe step for the accelerated projected gradient.
    spread = used(np.ones(len(options)))
    step = 1 / max(1e-9, float((m * spread[a] + n * spread[b]).max()))
    x = ahead = np.zeros(len(options))
    for k in range(ROUNDS):
        miss = used(ahead) - target
        new = np.maximum(0, ahead - step * (m * miss[a] + n * miss[b]))
        ahead = new + k / (k + 3) * (new - x)
        x = new
    left, times = counts.copy(), np.zeros(len(options), dtype=np.int64)
    for i in np.argsort(-x, kind="stable"):
        most = left[a[i]] // m[i]
        if n[i]:
            most = min(most, left[b[i]] // n[i])
        times[i] = k = min(most, max(1, round(x[i])))  # what rounding leaves over is used up greedily
        left[a[i]] -= k * m[i]
        left[b[i]] -= k * n[i]
    return times


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Places for documents of these lengths (1 or more).

    Returns, per piece and in the order of the documents and their ids: document, first id in it, length, sequence
    and offset in the sequence.
    """
    whole, rest = lengths // window, lengths % window
    documents = np.repeat(np.arange(len(lengths)), whole)
    starts = (np.arange(len(documents)) - np.repeat(np.cumsum(whole) - whole, whole)) * window
    n_sequences = len(documents)
    parts = [(documents, starts, np.full(len(documents), window), np.arange(n_sequences), np.zeros(len(documents), int))]

    by_length = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=window)
    taken = np.cumsum(counts) - counts  # where each length's next free document stands in by_length
    ends = np.cumsum(counts)
    counts[0] = 0
    taken[0] = ends[0]
    options = combinations(counts, window)
    times = repeat_counts(options, counts) if len(options) else np.zeros(0, int)
    for (a, m, b, n), k in zip(options[times > 0].tolist(), times[times > 0].tolist(), strict=True):
        for length, repeats, first in ((a, m, 0), (b, n, m * a)):
            own = by_length[taken[length]:taken[length] + k * repeats]
            taken[length] += k * repeats
            turn = np.arange(k * repeats)
            parts.append((own, whole[own] * window, np.full(len(own), length), n_sequences + turn // max(1, repeats), first + turn % max(1, repeats) * length))
        n_sequences += k
    own = np.concatenate([by_length[t:e] for t, e in zip(taken[::-1], ends[::-1], strict=True)])
    size = rest[own]
    place = np.cumsum(size) - size
    head = np.minimum(size, window - place % window)
    parts.append((own, whole[own] * window, head, n_sequences + place // window, place % window))
    cut = head < size
    parts.append((own[cut], (whole[own] * window + head)[cut], (size - head)[cut], n_sequences + place[cut] // window + 1, np.zeros(int(cut.sum()), int)))

    pieces = [np.concatenate(column) for column in zip(*parts, strict=True)]
    order = np.lexsort((pieces[1], pieces[0]))
    return tuple(column[order] for column in pieces)


def pack(
    documents: DataFrame,
    definition: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 4096,
    block_ids: int = 6_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` token ids.

    ``definition`` is the text of a ``tokenizers`` file.  A document's ids are those of its whole text, without
    special tokens, and then ``end_id``; a missing or empty text has the end id alone.  Each id lies in exactly one
    piece.  Returns a row per piece: the id column, start (its document's ids before it), length, doc_tokens,
    sequence_id, offset (in the sequence, without gaps) and ids (little-endian unsigned 32-bit integers).  Repeated
    documents are packed each; an empty table gives no rows.  Other columns of ``documents`` are left out.  About
    ``block_ids`` ids are packed together.
    """
    source = documents.select(id_column, text_column)
    id_type = dict(documents.dtypes)[id_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        first_sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first_sequence
            keys = pa.concat_arrays([k for k, _, _ in held])
            lengths = np.concatenate([n for _, n, _ in held])
            ids = np.concatenate([i for _, _, i in held])
            held.clear()
            document, start, length, sequence, offset = pack_lengths(lengths, window)
            bounds = np.concatenate([[0], np.cumsum(length)])
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
            columns = [keys.take(pa.array(document)), *(pa.array(x, pa.int64()) for x in (start, length, lengths[document], first_sequence + sequence, offset))]
            first_sequence += int(sequence.max()) + 1
            for at in range(0, len(values), 2000):  # the ids are copied a slice at a time
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(at, 2000) for column in columns), values.slice(at, 2000).cast(pa.binary())],
                    [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

        for batch in batches:
            for part in steps(batch, text_column):
                ids, offsets = tokenizer.encode(part.column(text_column))
                lengths = np.diff(offsets) + 1
                held.append((part.column(id_column), lengths, np.insert(ids, offsets[1:], end_id).astype("<u4")))
                if sum(int(n.sum()) for _, n, _ in held) >= block_ids:
                    yield from flush()
        if held:
            yield from flush()

    return source.mapInArrow(
        run, f"`{id_column}` {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
