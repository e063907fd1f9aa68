"""Fast token ids of whole texts for vocabularies that treat each word on its own.

Natural text repeats its words, so each distinct word is encoded by the ``tokenizers`` library once and its ids are
then reused.  This gives exactly the library's ids whenever the vocabulary drops white space and never joins text
across it, which is tried out when a vocabulary is loaded; for any other vocabulary whole texts go to the library.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmix.llm.word_bpe import LONGEST, WordBpe
from salesmix.llm.worker import kept

#: ASCII punctuation that may end a word.  No apostrophe (it can open a contraction) and no angle bracket (it ends
#: the names of special tokens).
TRAILING = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~0123456789"

#: Bytes that the words remembered by a Python worker may take; the memory is emptied when they take more.
REMEMBERED_BYTES = 100_000_000

#: About what a word takes besides its letters and ids.
WORD_BYTES = 160

#: Bytes of text encoded together, which bounds the memory of one step.
BYTES_PER_STEP = 4_000_000


def definition_text(folder: str | None, name: str) -> str:
    """The text of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@contextmanager
def no_cycles() -> Iterator[None]:
    """Pause the search for reference cycles while many objects without any are made and kept: it would go over all
    of them again and again."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, held as bytes."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {"": b""}
        self.size = 0
        one, two, both, blank = (self._by_library([t])[0] for t in ("Ab,c", "d.", "Ab,c d.\nd.", " \n "))
        self.by_word = both == one + two + two and not blank
        try:
            self.quick = WordBpe(definition) if self.by_word else None
        except (KeyError, ValueError):  # another kind of vocabulary
            self.quick = None
        if self.quick:
            trial = ["a", "straße", "encoding", "ünïçôdé"]
            if self.quick.encode([w.encode() for w in trial]) != self._by_library(trial):
                self.quick = None

    def _by_library(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Encode new words; one that ends in a letter and then punctuation is cut there, where no token crosses."""
        known = self.words
        if not self.by_word:
            known.update(zip(words, self._by_library(list(words)), strict=True))
            return
        cut, new = {}, {w for w in words if w.isalpha()}
        for word in words - new:
            stem = word.rstrip(TRAILING)
            if stem != word and stem and stem[-1].isalpha():
                tail = word[len(stem):]
                cut[word] = stem, tail
                new.update(w for w in (stem, tail) if w not in known)
            else:
                new.add(word)
        if self.quick:
            plain = [w for w in new if len(w) < LONGEST // 3 and w.isalpha() and (w.isascii() or "\u0130" not in w and max(w) < "\u0250")]
            lower = " ".join(plain).lower().encode().split(b" ")
            if plain:
                known.update(zip(plain, self.quick.encode(lower), strict=True))
            new.difference_update(plain)
        rest = list(new)
        known.update(zip(rest, self._by_library(rest), strict=True))
        for word, (stem, tail) in cut.items():
            known[word] = known[stem] + known[tail]

    @no_cycles()
    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the offsets at which each text's ids start and the last ones end.

        A missing text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.by_word:
            texts = pc.replace_substring(texts, "\n", " ")
            texts = pc.replace_substring_regex(texts, r"([\pL\pN])([.,]) ", r"\1 \2 ")
            words = pc.split_pattern(texts, " ")
            coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
        else:
            coded, ends = texts.dictionary_encode(), np.arange(len(texts) + 1)
        if self.size > REMEMBERED_BYTES:
            self.words, self.size = {"": b""}, 0
        distinct = coded.dictionary.to_pylist()
        if new := set(distinct).difference(self.words):
            before = len(self.words)
            self._learn(new)
            self.size += WORD_BYTES * (len(self.words) - before) + 5 * sum(map(len, new))
        found = list(map(self.words.__getitem__, distinct))
        joined = pa.array(found, type=pa.large_binary()).take(coded.indices)
        _, offsets, ids = joined.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[:len(joined) + 1] // 4
        return np.frombuffer(ids or b"", dtype="<u4"), offsets[ends - ends[0]]


def word_tokenizer(definition: str) -> WordTokenizer:
    """The Python worker's tokenizer, so its words stay known from task to task."""
    return kept(WordTokenizer, definition)


def steps(batch: pa.RecordBatch, text: str, size: int = BYTES_PER_STEP) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices of about ``size`` bytes of text each, of one row at least.

    After each, Arrow gives back the memory that it no longer uses and would otherwise keep in every worker.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    before, first = np.cumsum(lengths) - lengths, 0
    while first < len(batch):
        end = max(first + 1, int(np.searchsorted(before, before[first] + size)))
        yield batch.slice(first, end - first)
        pa.default_memory_pool().release_unused()
        first = end
