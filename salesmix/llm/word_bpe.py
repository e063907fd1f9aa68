"""Byte-pair encoding of many short words at once, in numpy.

All words advance together: each round joins the leftmost pair of lowest rank in every word that still has one, so
the work per word is a few array operations.  It serves vocabularies whose last symbol of a word is marked, as
``</w>`` is, and gives the ids of the ``tokenizers`` library.
"""

from __future__ import annotations

import json

import numpy as np

#: Slots of a level of the pair table; colliding pairs move to the next level.
SLOTS = 1 << 20

#: A longer word (in UTF-8 bytes) is left to the library.
LONGEST = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printing else chr(next(others)) for b in range(256)]


class PairTable:
    """Finds the merge of a pair of token ids; pairs without one get the number of merges."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        self.none = len(left)
        self.keys = np.append(left.astype(np.int64) << 32 | right, -1)
        self.levels = []
        rest = np.arange(self.none)
        while len(rest):
            slots = np.full(SLOTS, self.none, dtype=np.int32)
            at = self._slot(self.keys[rest], len(self.levels))
            slots[at[::-1]] = rest[::-1]
            self.levels.append(slots)
            rest = rest[slots[at] != rest]

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return (mixed >> np.uint64(44)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        found = self.levels[0][self._slot(keys, 0)]
        found = np.where(self.keys[found] == keys, found, self.none)
        for level, slots in enumerate(self.levels[1:], 1):
            other = slots[self._slot(keys, level)]
            found = np.where(self.keys[other] == keys, other, found)
        return found


class WordBpe:
    """Encodes words made of letters only."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        suffix, ids = model.get("end_of_word_suffix"), model["vocab"]
        if not suffix:
            raise ValueError("the vocabulary doesn't mark the end of a word")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.inner = np.array([ids[c] for c in byte_characters()], dtype=np.int32)
        self.final = np.array([ids[c + suffix] for c in byte_characters()], dtype=np.int32)
        self.table = PairTable(*(np.array([ids[p[side]] for p in pairs], dtype=np.int32) for side in (0, 1)))
        self.joined = np.array([ids[a + b] for a, b in pairs], dtype=np.int32)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each word, given in lower case as UTF-8 of 1 to LONGEST bytes."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            text = np.frombuffer(b"".join([words[i] for i in at]), dtype=np.uint8).reshape(len(at), length)
            tokens = self.inner[text]
            tokens[:, -1] = self.final[text[:, -1]]
            going, n_tokens = np.arange(len(at)), np.full(len(at), length)
            result = tokens.copy()
            ranks = self.table.find(tokens[:, :-1], tokens[:, 1:]) if length > 1 else None
            columns = np.arange(length)
            while length > 1 and len(going):
                best = ranks.argmin(axis=1)
                rank = ranks[np.arange(len(going)), best]
                done = rank == self.table.none
                if done.any():
                    result[going[done]] = tokens[done]
                    stay = ~done
                    going, tokens, ranks, best, rank = going[stay], tokens[stay], ranks[stay], best[stay], rank[stay]
                    if not len(going):
                        break
                rows = np.arange(len(going))
                source = np.minimum(columns + (columns > best[:, None]), length - 1)
                tokens, ranks = np.take_along_axis(tokens, source, 1), np.take_along_axis(ranks, source[:, :-1].clip(max=length - 2), 1)
                tokens[:, -1] = -1
                ranks[:, -1] = self.table.none
                tokens[rows, best] = self.joined[rank]
                n_tokens[going] -= 1
                for near in (best - 1, best):  # only the pairs beside the new token change
                    ok = np.flatnonzero((near >= 0) & (near + 1 < n_tokens[going]))
                    ranks[ok, near[ok]] = self.table.find(tokens[ok, near[ok]], tokens[ok, near[ok] + 1])
                gone = np.flatnonzero(best + 1 >= n_tokens[going])
                gone = gone[best[gone] < length - 1]
                ranks[gone, best[gone]] = self.table.none
            flat = result.astype("<u4").tobytes()
            for row, (i, n) in enumerate(zip(at.tolist(), n_tokens.tolist(), strict=True)):
                start = row * int(length) * 4
                out[i] = flat[start:start + n * 4]
        return out
