"""Byte-level BPE encoding and decoding of whole texts.

A text is split by a pattern, and each match is encoded by a finite-state transducer compiled from the ranks of a
vocabulary.  Matches repeat a lot, so stretches of text between white space are encoded once and their ids reused.
Decoding turns ids to bytes and an incremental UTF-8 state machine lets out complete characters only, however the
stream of ids is cut.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from salesmix.llm.tokens import no_cycles, steps
from salesmix.llm.transducer import BpeTransducer

#: How texts are split before encoding; tokens never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before a space or line feed: there, a match may cross the cut.  Also the mark used for cutting.
UNCUT = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \n]|\x01"

#: Stretches of text remembered per Python worker, and the longest of them.
REMEMBERED, LONGEST = 800_000, 64


def load_ranks(path: str) -> str:
    """The text of a file of ranks: lines of a token in base 64 and its rank."""
    with open(path, encoding="ascii") as file:
        return file.read()


def ranks_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Utf8Stream:
    """Decodes UTF-8 that arrives in pieces.

    The state is the incomplete character at the end of what has arrived: how many bytes it still needs and which
    values the next one may have.  Bytes that can't be part of a character become U+FFFD.
    """

    def __init__(self) -> None:
        self.pending = b""

    @staticmethod
    def _needs(lead: int) -> tuple[int, int, int]:
        """Bytes that follow a lead byte, and the range of the first of them."""
        if 0xC2 <= lead <= 0xDF:
            return 1, 0x80, 0xBF
        if 0xE0 <= lead <= 0xEF:
            return 2, 0xA0 if lead == 0xE0 else 0x80, 0x9F if lead == 0xED else 0xBF
        if 0xF0 <= lead <= 0xF4:
            return 3, 0x90 if lead == 0xF0 else 0x80, 0x8F if lead == 0xF4 else 0xBF
        return 0, 0, 0

    def feed(self, data: bytes, last: bool = False) -> str:
        """The characters that ``data`` completes; with ``last``, also what is left over."""
        data = self.pending + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):  # the last character may be incomplete
            lead = data[-back]
            if lead & 0xC0 != 0x80:
                needs, low, high = self._needs(lead)
                if needs >= back and (back == 1 or low <= data[1 - back] <= high):
                    cut = len(data) - back
                break
        if last:
            cut = len(data)
        self.pending = data[cut:]
        return data[:cut].decode("utf-8", errors="replace")


class ByteBpe:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.transducer = BpeTransducer(self.ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        size = max(self.ranks.values()) + 1
        spelling = [b""] * size
        for token, rank in self.ranks.items():
            spelling[rank] = token
        self.spelling = pa.array(spelling, type=pa.large_binary())
        self.digits = pa.array([b"%d " % i for i in range(size)], type=pa.large_binary())
        self.known: dict[str, bytes] = {}
        self.matches: dict[str, bytes] = {}

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches of text; matches that several of them share are encoded once."""
        split = list(map(self.pattern.findall, stretches))
        new = {match: match.encode() for matches in split for match in matches if match not in self.matches}
        rest = []
        for match, token in new.items():
            rank = self.ranks.get(token)
            if rank is None:
                rest.append(match)
            else:
                self.matches[match] = rank.to_bytes(4, "little")
        self.matches.update(zip(rest, self.transducer.encode_all([new[match] for match in rest]), strict=True))
        for stretch, matches in zip(stretches, split, strict=True):
            self.known[stretch] = b"".join(map(self.matches.__getitem__, matches))
        for match in rest:
            if len(match) > LONGEST:
                del self.matches[match]

    @no_cycles()
    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All ids of ``texts`` in one array, and the offsets where each text's ids start and the last ones end."""
        if len(self.known) > REMEMBERED:
            self.known, self.matches = {}, {}
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x01 "), "\n", "\x01\n")
        whole = pc.match_substring_regex(texts, UNCUT)
        if pc.any(whole).as_py():  # few texts: each is one stretch, apart from the others
            parts = pa.array([[t] if w else m.split("\x01") for t, m, w in zip(texts.to_pylist(), marked.to_pylist(), whole.to_pylist(), strict=True)], type=pa.large_list(pa.large_string()))
        else:
            parts = pc.split_pattern(marked, "\x01")
        coded, ends = parts.flatten().dictionary_encode(), parts.offsets.to_numpy()
        distinct = coded.dictionary.to_pylist()
        self._learn([stretch for stretch in distinct if stretch not in self.known])
        found = pa.array(map(self.known.__getitem__, distinct), type=pa.large_binary())
        for stretch in distinct:
            if len(stretch) > LONGEST:
                del self.known[stretch]
        _, offsets, ids = (joined := found.take(coded.indices)).buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[:len(joined) + 1] // 4
        return pa.array(np.frombuffer(ids or b"", dtype="<u4")), offsets[ends - ends[0]]

    @staticmethod
    def _joined(table: pa.Array, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
        """The entries of ``table`` for ``ids`` as one stretch of bytes, and where each entry starts."""
        taken = table.take(ids)
        _, offsets, data = taken.buffers()
        return memoryview(data or b""), np.frombuffer(offsets, dtype=np.int64)

    def decode(self, ids: pa.Array) -> memoryview:
        """The bytes that ``ids`` stand for."""
        return self._joined(self.spelling, ids)[0]

    def decode_stream(self, ids: pa.Array, window: int = 65_536) -> Iterator[str]:
        """The text of ``ids``, a window at a time, each of complete characters."""
        stream = Utf8Stream()
        for at in range(0, len(ids), window):
            yield stream.feed(bytes(self.decode(ids.slice(at, window))), last=at + window >= len(ids))

    def numbers(self, ids: pa.Array) -> tuple[memoryview, np.ndarray]:
        """The ids in decimal, each with a space after it, and where each starts."""
        return self._joined(self.digits, ids)


@lru_cache(maxsize=2)
def byte_bpe(ranks: str) -> ByteBpe:
    """One codec per Python worker and vocabulary."""
    return ByteBpe(ranks)


def round_trip(documents: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    ``ranks`` is the text of a rank file.  Returns a row per document: the id column, n_tokens, token_ids (their
    decimal forms joined by a space, as UTF-8) and decoded (the text made of the ids).  A missing text counts as
    empty and has no ids.  Other columns are left out.
    """
    source = documents.select(id_column, text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe(ranks)
        for batch in batches:
            for part in steps(batch, text_column):
                ids, offsets = codec.encode(part.column(text_column))
                numbers, starts = codec.numbers(ids)
                bounds = starts[offsets].tolist()
                spelled = [bytes(numbers[a:max(a, b - 1)]) for a, b in zip(bounds, bounds[1:], strict=False)]
                decoded = ["".join(codec.decode_stream(ids.slice(a, b - a))) for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_column), pa.array(np.diff(offsets)), pa.array(spelled, pa.binary()), pa.array(decoded, pa.string())],
                    [id_column, "n_tokens", "token_ids", "decoded"],
                )

    id_type = dict(documents.dtypes)[id_column]
    return source.mapInArrow(run, f"`{id_column}` {id_type}, n_tokens long, token_ids binary, decoded string")
