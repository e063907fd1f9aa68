"""Toxic text by compression distance.

Two separate zstandard dictionaries are trained on labelled text: one on the ordinary documents, and one on those
windows of the toxic documents that are rare elsewhere; trained on all of them, it would mostly hold ordinary text, which
toxic documents consist of too.  Each word of a text is a window: where the toxic dictionary compresses it to fewer bytes
than the ordinary one, the window speaks for toxicity, by as much as such lengths do in the labelled documents.  The
evidence of a document is the sum over its windows, and a threshold calibrated on the labelled documents decides.
Repeated windows are compressed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmix.llm.tokens import steps
from salesmix.llm.worker import kept

#: Marks at the ends of a word that don't belong to it.
MARKS = ".,!?;:*#$%&|\"'()[]{}"

#: Letters in a row by which words are judged alike.
GRAM = 5

#: A run of letters marks toxic text if it stands in so many different places there, and is so many times as
#: frequent there as in ordinary text.
LEAST_PLACES, LEAST_RATIO = 5, 8

#: The toxic dictionary is trained on a word if the share of toxic texts that hold it is so many times that of others.
LEAST_WORD_RATIO = 20

#: Bytes of the dictionaries, and of the segments and the matches within them by which zstandard chooses what to keep.
ORDINARY_SIZE, TOXIC_SIZE = 64_000, 8_000
SEGMENT, MATCH = 24, 6

#: Gains in bytes from -1 to this are told apart, and so are the bytes that a window takes with the toxic dictionary.
MOST_GAIN, MOST_LEFT = 10, 15
CASES = (MOST_GAIN + 2) * (MOST_LEFT + 1)

#: Windows remembered per Python worker, and the longest of them; a longer word is cut to windows of that length.
REMEMBERED, LONGEST = 200_000, 64


def parts(word: str) -> list[str]:
    """A word in pieces of LONGEST letters at most."""
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)] or [""]


def window(word: str) -> str:
    """A lower-case word without the marks around it, between spaces."""
    return f" {word.strip(MARKS)} "


class ToxicityModel:
    """What tasks need to score texts; made of plain values, so it is small to send."""

    def __init__(self, ordinary: bytes, toxic: bytes, frame: tuple[bytes, bytes]) -> None:
        self.ordinary, self.toxic, self.frame = ordinary, toxic, frame
        self.weights = [0.0] * CASES
        self.threshold = 1.0

    def key(self) -> tuple:
        return self.ordinary, self.toxic, self.frame, tuple(self.weights)


class Windows:
    """Compresses windows with both dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes, frame: tuple[bytes, bytes], weights: tuple[float, ...]) -> None:
        options = zstandard.ZstdCompressionParameters.from_level(
            12, write_content_size=False, write_checksum=False, write_dict_id=False, min_match=3, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        self.compressors = []
        for content in (ordinary, toxic):
            dictionary = zstandard.ZstdCompressionDict(content + frame[0] + frame[1], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=options)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=options))
        self.frame, self.weights = frame, weights
        self.fixed = len(self.compressors[1].compress(frame[0] + frame[1]))
        self.known: dict[str, float] = {}

    def case(self, text: str) -> int:
        """Which of the CASES a window is: by the bytes that the toxic dictionary saves and those that it still needs."""
        data = self.frame[0] + text.encode() + self.frame[1]  # ordinary words around it make up for fixed costs
        ordinary, toxic = (len(c.compress(data)) for c in self.compressors)
        return (min(max(ordinary - toxic, -1), MOST_GAIN) + 1) * (MOST_LEFT + 1) + min(max(toxic - self.fixed, 0), MOST_LEFT)

    def evidence(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            found = sum(self.weights[self.case(window(p))] for p in parts(word))
            if len(word) <= LONGEST:
                self.known[word] = found
        return found

    def total(self, texts: pa.Array) -> np.ndarray:
        """The evidence of each text; none for a missing or empty one."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
        coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
        found = np.array([self.evidence(w) for w in coded.dictionary.to_pylist()] or [0.0])
        sums = np.concatenate([[0.0], np.cumsum(found[coded.indices.to_numpy()])])
        ends = ends - ends[0]
        return sums[ends[1:]] - sums[ends[:-1]]


def _grams(text: str) -> Iterable[str]:
    return {text[i:i + GRAM] for i in range(len(text) - GRAM + 1)}


def _trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary that zstandard trains on samples; the samples as they are where they are too few or short for that."""
    try:
        return zstandard.train_dictionary(size, samples, k=SEGMENT, d=MATCH).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _lists(flat: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen ones of the lists that lie in ``flat`` one after another, joined."""
    times = sizes[chosen]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return flat[np.repeat((np.cumsum(sizes) - sizes)[chosen], times) + nth]


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel | None:
    """Train the dictionaries and calibrate them; None unless there are texts of both kinds that can be told apart."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    coded, sizes = words.flatten().dictionary_encode(), np.diff(words.offsets.to_numpy())
    numbers: dict[str, int] = {}  # of the different windows
    of_word = [[numbers.setdefault(window(p), len(numbers)) for p in parts(w)] for w in coded.dictionary.to_pylist()]
    n_parts, at = np.fromiter(map(len, of_word), dtype=np.int64, count=len(of_word)), coded.indices.to_numpy()
    code = _lists(np.array([p for own in of_word for p in own], dtype=np.int64), n_parts, at)
    text = np.repeat(np.repeat(np.arange(len(sizes)), sizes), n_parts[at])
    toxic, names, n = labels[text] == 1, list(numbers), len(numbers)
    if not toxic.any() or toxic.all():
        return None

    gram_numbers: dict[str, int] = {}
    grams = [[gram_numbers.setdefault(g, len(gram_numbers)) for g in sorted(_grams(name))] for name in names]
    n_grams = np.fromiter(map(len, grams), dtype=np.int64, count=n)
    flat = np.array([g for own in grams for g in own], dtype=np.int64)
    before = np.append(n, code[:-1])
    before[np.flatnonzero(np.diff(text, prepend=-1))] = n

    def places(kind: np.ndarray) -> np.ndarray:
        """In how many places each run of letters stands: the different words before it, so copies of a text add none."""
        pairs = np.unique(before[kind] * n + code[kind])
        gram = _lists(flat, n_grams, pairs % n)
        return np.bincount(np.unique(gram * (n + 1) + np.repeat(pairs // n, n_grams[pairs % n])) // (n + 1), minlength=len(gram_numbers))

    in_toxic = places(toxic)
    possible = np.bincount(np.repeat(np.arange(n), n_grams), in_toxic[flat] >= LEAST_PLACES, minlength=n) > 0
    ratio = in_toxic * ((~toxic).sum() / toxic.sum()) / (1 + places(~toxic & possible[code]))
    marks = (in_toxic >= LEAST_PLACES) & (ratio >= LEAST_RATIO)
    marked = np.bincount(np.repeat(np.arange(n), n_grams), marks[flat], minlength=n) > 0

    def in_texts(kind: np.ndarray) -> np.ndarray:
        """In how many texts of a kind each window stands."""
        return np.bincount(np.unique(text[kind] * n + code[kind]) % n, minlength=n)

    # Ordinary words that only hold a marking run of letters by chance would lend their savings to other such words.
    marked &= in_texts(toxic) * (labels != 1).sum() >= LEAST_WORD_RATIO * (in_texts(~toxic) + 0.5) * (labels == 1).sum()
    if not marked.any():
        return None

    windows = [name.encode() for name in names]

    def samples(kind: np.ndarray) -> list[bytes]:
        """The windows of a kind, joined for each text that has any."""
        own = np.split(code[kind], np.flatnonzero(np.diff(text[kind])) + 1)
        return [b"".join(windows[w] for w in some) for some in own if len(some)]

    # Both parts of the frame stand in the dictionaries as they are, so they shrink to a few bytes each.  Otherwise
    # zstandard would store most frames with a short word as they are, and a dictionary that has the word saved nothing.
    count = in_texts(~toxic)
    common = [windows[w] for w in sorted(np.flatnonzero(count).tolist(), key=lambda w: (-count[w], names[w]))[:12]]
    frame = b"".join(common[5::-1]), b"".join(common[11:5:-1])
    model = ToxicityModel(_trained(samples(~toxic), ORDINARY_SIZE), _trained(samples(toxic & marked[code]), TOXIC_SIZE), frame)
    cases = np.array(list(map(Windows(*model.key()).case, names)))[code]
    seen = np.stack([np.bincount(cases[kind], minlength=CASES) + 0.5 for kind in (~toxic, toxic)])
    weight = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    weight[:2 * (MOST_LEFT + 1)] = 0  # no gain is no evidence, however long a text is
    model.weights = np.where(weight >= 1, weight, 0).tolist()

    evidence = np.bincount(text, np.array(model.weights)[cases], minlength=len(sizes))
    levels = np.unique(evidence)
    between = [*((levels[1:] + levels[:-1]) / 2), levels[-1] + 1]
    # Both kinds count equally, however few toxic texts there are.
    model.threshold = float(max(between, key=lambda t: (evidence[labels == 1] >= t).mean() + (evidence[labels != 1] < t).mean()))
    return model


def learn(
    labelled: DataFrame, text_column: str = "text", label_column: str = "label", id_column: str = "doc_id", most: int = 3000
) -> ToxicityModel | None:
    """Learn from labelled texts (1: toxic, 0: not; rows with another or no label are left out).

    At most ``most`` rows are used, chosen by a hash of their ids.  None if they don't tell the kinds apart.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull())
    rows = rows.select(id_column, text_column, F.col(label_column).cast("int").alias("label"))
    sample = rows.orderBy(F.xxhash64(id_column), id_column).limit(most).select(text_column, "label").toArrow()
    return fit(sample.column(0).combine_chunks(), sample.column(1).to_numpy())


def score(documents: DataFrame, model: ToxicityModel | None, text_column: str = "text", name: str = "score") -> DataFrame:
    """``documents`` with the score of every whole text in a last column ``name`` (replacing one of that name).

    0.5 or more means toxic.  Missing and empty texts hold no evidence and score low; without a model, all score 0.
    """
    rest = documents.drop(name)
    if model is None:
        return rest.withColumn(name, F.lit(0.0))
    key, threshold = model.key(), model.threshold

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = kept(Windows, *key)
        for batch in batches:
            for part in steps(batch, text_column):
                above = np.clip(windows.total(part.column(text_column)) - threshold, -50, 50)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-above)))], [*part.schema.names, name])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField(name, DoubleType())]))
