"""Byte-pair encoding as a finite-state transducer that is made deterministic while it runs.

The byte-pair encoding of a text has a local description: every prefix of the text ends in exactly one last token,
and a token may follow another one if, and only if, encoding the two alone gives back those two.  The transducer
follows all tokens that may be under way at once.  One of its states is the set of those possibilities: for each,
the place reached in the tree of tokens and the tokens to write should it win.  What all possibilities agree on is
written at once, so output follows input after a bounded lookahead, at most the longest token.  States and their
transitions are worked out when first met and remembered.

Many short texts take the transducer's steps together, in numpy: in each round all of them read their next byte, and
the possibilities of all are one list.  That needs no remembered states, of which texts full of rare words have too many.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from salesmix.llm.word_bpe import PairTable

#: States remembered; the machine starts afresh between two texts when it knows more.
REMEMBERED_STATES = 300_000

#: Rank of what doesn't join.
NEVER = 1 << 62

#: Texts that take their steps together, and the longest of them in bytes.
TOGETHER, SHORT = 50_000, 64

#: Slots for remembered answers to whether one token may follow another.
ANSWERS = 1 << 20


class Followers:
    """Tells for many pairs of tokens at once whether the second may stand after the first, as ``may_follow`` does."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        size = max(ranks.values()) + 1
        splits = [(ranks[t[:i]], ranks[t[i:]], r, len(t)) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, whole, length = np.array(splits, dtype=np.int64).reshape(-1, 4).T
        self.pairs, self.across = PairTable(left, right), np.append(whole, NEVER)
        # The two tokens that join to a token, and the rank of that join (-1: it is a byte, or its bytes give other tokens).
        self.first, self.second, self.made = np.zeros(size, np.int32), np.zeros(size, np.int32), np.full(size, -1)
        self.stands = np.zeros(size, bool)
        self.stands[[r for t, r in ranks.items() if len(t) == 1]] = True
        for n in np.unique(length):  # the halves of a token are shorter than it
            a, b, t = (x[length == n] for x in (left, right, whole))
            fit = self.stands[a] & self.stands[b] & (self.made[a] < t) & (self.made[b] < t)
            a, b, t = a[fit], b[fit], t[fit]
            fit = self._apart(a, b, t)
            self.first[t[fit]], self.second[t[fit]], self.made[t[fit]], self.stands[t[fit]] = a[fit], b[fit], t[fit], True
        self.asked, self.answers = np.full(ANSWERS, -1), np.zeros(ANSWERS, bool)

    def _apart(self, left: np.ndarray, right: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Whether no join across the border comes before those that build the tokens, nor after them under ``below``.

        The joins on both sides of the border are undone, the last one first.
        """
        apart, going = np.ones(len(left), bool), np.arange(len(left))
        next_left = next_right = below
        while len(going):
            across = self.across[self.pairs.find(left, right)]
            joins = (across < next_left) & (across <= next_right)
            apart[going[joins]] = False
            made_left, made_right = self.made[left], self.made[right]
            stay = np.flatnonzero(~joins & (np.maximum(made_left, made_right) >= 0))
            going, left, right, next_left, next_right, made_left, made_right = (
                x[stay] for x in (going, left, right, next_left, next_right, made_left, made_right))
            undo = made_left > made_right
            next_left, next_right = np.where(undo, made_left, next_left), np.where(undo, next_right, made_right)
            left, right = np.where(undo, self.second[left], left), np.where(undo, right, self.first[right])
        return apart

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``left`` is -1 at the start of a text."""
        keys = left.astype(np.int64) << 32 | right
        slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        found = np.where(left < 0, self.stands[right], self.answers[slots])
        new = np.flatnonzero((self.asked[slots] != keys) & (left >= 0))
        if len(new):
            _, one = np.unique(keys[new], return_index=True)
            one = new[one]
            answers = self.stands[right[one]] & self._apart(left[one], right[one], np.full(len(one), NEVER))
            found[new] = answers[np.searchsorted(keys[one], keys[new])]
            # Of pairs for the same slot the last one stays, in both arrays.
            self.asked[slots[one]], self.answers[slots[one]] = keys[one], answers
        return found


class BpeTransducer:
    """Encodes byte strings by ranks: two neighbouring tokens join if their bytes together have a rank, the lowest
    rank first and the leftmost of equals.

    ``ranks`` maps the bytes of each token to its rank, which is also its id; every single byte has one.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.children: list[dict[int, int]] = [{}]  # the tree of tokens, by next byte
        self.token_at: list[bytes | None] = [None]  # the token that ends at a node
        edges = []  # the one to node i + 1 is number i
        for token in ranks:
            node = 0
            for byte in token:
                child = self.children[node].get(byte)
                if child is None:
                    child = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                    edges.append((node, byte))
                node = child
            self.token_at[node] = token
        self.edges = PairTable(*np.array(edges, dtype=np.int64).T)
        self.ends = np.array([-1 if t is None else ranks[t] for t in self.token_at[1:]])
        self.followers = Followers(ranks)
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.growth: dict[tuple[bytes, bool], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((0, (b"",)),)
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]
        self.endings: list[tuple[int, ...]] = [()]

    def joined(self, text: bytes, below: int = NEVER) -> list[bytes]:
        """Byte-pair encoding by its definition, with the ranks under ``below``."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that join to ``token``; None if it is one byte or encoding its bytes gives something else."""
        if token not in self.halves:
            parts = self.joined(token, self.ranks[token]) if len(token) > 1 else []
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def _edge(self, token: bytes, right: bool) -> list[tuple[bytes, int]]:
        """How the token at one edge of ``token`` grows from a byte to all of it, each with the rank of its next join."""
        key = token, right
        if key not in self.growth:
            chain, rank = [], NEVER
            while token:
                chain.append((token, rank))
                rank = self.ranks[token]
                halves = self._halves(token)
                token = halves[right] if halves else b""
            self.growth[key] = chain[::-1]
        return self.growth[key]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can stand after ``left`` (nothing, at the start) in an encoded text: in the order of ranks,
        no join across the border comes before the joins that build the two tokens, nor after them."""
        known = self.follows.get((left, right))
        if known is None:
            known = len(right) == 1 or self._halves(right) is not None
            if left and known:
                a, b, i, j = self._edge(left, True), self._edge(right, False), 0, 0
                while known:
                    (here, next_here), (there, next_there) = a[i], b[j]
                    across = self.ranks.get(here + there, NEVER)
                    if across < next_here and across <= next_there and across != NEVER:
                        known = False
                    elif next_here == next_there == NEVER:
                        break
                    elif next_here <= next_there:
                        i += 1
                    else:
                        j += 1
            self.follows[left, right] = known
        return known

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Work out and remember where ``byte`` leads from a state, and what it lets the machine write."""
        going, ended = [], None
        for node, pending in self.states[number]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            if self.children[child]:
                going.append((child, pending))
            token = self.token_at[child]
            if ended is None and token is not None and self.may_follow(pending[-1], token):
                ended = (*pending, token)
        if ended is None:
            raise ValueError(f"byte {byte} can't be encoded here")
        going.append((0, ended))
        agreed = 0  # the last token that all agree on stays, to judge what may follow it
        shortest = min(len(pending) for _, pending in going)
        while agreed + 1 < shortest and len({pending[agreed + 1] for _, pending in going}) == 1:
            agreed += 1
        written = tuple(self.ranks[t] for t in going[0][1][1:agreed + 1])
        state = tuple((node, pending[agreed:]) for node, pending in going)
        target = self.numbers.get(state)
        if target is None:
            target = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.endings.append(tuple(self.ranks[t] for t in state[-1][1][1:]))
        self.steps[number][byte] = target, written
        return target, written

    def encode(self, text: bytes) -> list[int]:
        """The token ids of ``text``."""
        if len(self.states) > REMEMBERED_STATES:
            self._restart()
        steps, state, out = self.steps, 0, []
        for byte in text:
            step = steps[state].get(byte)
            if step is None:
                step = self._step(state, byte)
            state, written = step
            if written:
                out += written
        out += self.endings[state]
        return out

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        for i in np.flatnonzero(lengths > SHORT).tolist():
            out[i] = np.array(self.encode(texts[i]), dtype="<u4").tobytes()
        order = np.argsort(-lengths, kind="stable")
        order = order[(lengths[order] <= SHORT) & (lengths[order] > 0)]
        for at in range(0, len(order), TOGETHER):
            own = order[at:at + TOGETHER].tolist()
            for i, ids in zip(own, self._together([texts[i] for i in own]), strict=True):
                out[i] = ids
        return out

    def _together(self, texts: list[bytes]) -> list[bytes]:
        """``encode_all`` for texts of at least a byte, the longest first."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        data, starts = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(lengths) - lengths
        # The last token of each prefix and where it begins.
        last = np.full((len(texts), lengths[0] + 1), -1, dtype=np.int32)
        begins = np.zeros(last.shape, dtype=np.int16)
        text = begin = node = np.zeros(0, dtype=np.int64)  # tokens under way
        for place in range(int(lengths[0])):
            reading = int(np.searchsorted(-lengths, -place))  # texts longer than that
            more = text < reading
            text = np.concatenate([text[more], np.arange(reading)])
            begin = np.concatenate([begin[more], np.full(reading, place)])
            node = np.concatenate([node[more], np.zeros(reading, dtype=np.int64)])
            edge = self.edges.find(node, data[starts[text] + place])
            on = np.flatnonzero(edge < self.edges.none)
            text, begin, edge = text[on], begin[on], edge[on]
            node, token = edge.astype(np.int64) + 1, self.ends[edge]
            ended = np.flatnonzero(token >= 0)
            ended = ended[self.followers.may_follow(last[text[ended], begin[ended]], token[ended])]
            last[text[ended], place + 1], begins[text[ended], place + 1] = token[ended], begin[ended]
        ids, n_ids = np.full(last.shape, -1, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        going, end, column = np.arange(len(texts)), lengths, last.shape[1]
        while len(going):  # from the last token back to the first
            column -= 1
            ids[going, column] = last[going, end]
            n_ids[going] += 1
            end = begins[going, end]
            going, end = going[end > 0], end[end > 0]
        flat, ends = ids[ids >= 0].astype("<u4").tobytes(), (4 * np.cumsum(n_ids)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]
