"""SentencePiece models as weighted finite-state transducers.

The normaliser writes blanks as U+2581, the pieces map strings to ids, and
characters that no piece covers fall back to their UTF-8 bytes. Composed with a
text, these give a lattice whose cheapest path in the tropical semiring is the
encoding. In a unigram model an arc costs the piece's negative log probability.
In a byte-pair model arcs are free, but an arc may follow another only if
merging their joined text would leave exactly these two pieces; every prefix
then has one path of finite weight, which is the result of the merges.
"""

from __future__ import annotations

import functools
import math
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick

BLANK = "▁"
_UNIGRAM, _BPE = 1, 2
_UNKNOWN, _CONTROL, _UNUSED, _BYTE = 2, 3, 5, 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a Protocol Buffers message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


class Transducer:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, pieces: list[Piece], merges: bool, prefix_blank: bool = True, remembered: int = 400_000):
        self.merges, self.prefix_blank, self.remembered = merges, prefix_blank, remembered
        self.texts = [p.text for p in pieces]
        self.scores = [p.score for p in pieces]
        plain = {p.text: i for i, p in enumerate(pieces) if p.kind not in (_UNKNOWN, _CONTROL, _UNUSED, _BYTE)}
        self.unknown = next((i for i, p in enumerate(pieces) if p.kind == _UNKNOWN), 0)
        self.bytes = {int(p.text[3:5], 16): i for i, p in enumerate(pieces) if p.kind == _BYTE}
        self.ids = plain
        self.arcs = ahocorasick.Automaton()
        for text, i in plain.items():
            self.arcs.add_word(text, (i, len(text), 0.0 if merges else -self.scores[i]))
        self.arcs.make_automaton()
        raw = {i: bytes([b]) for b, i in self.bytes.items()}
        self.output = [raw.get(i, b"" if p.kind == _CONTROL else " ⁇ ".encode() if p.kind == _UNKNOWN
                               else p.text.replace(BLANK, " ").encode()) for i, p in enumerate(pieces)]
        # A character without a piece is a part of its own. Where no piece holds a
        # blank after another character, words never share a piece either.
        covered = "".join(re.escape(t) for t in plain if len(t) == 1 and t != BLANK)
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", t) for t in plain)
        words = f"{BLANK}+[{covered}]*|[{covered}]+" if apart else f"[{BLANK}{covered}]+"
        self.parts = re.compile(f"(?s:{words}|.)")
        self.known = _Remembered(self._cheapest_path, remembered)
        self.joins = _Remembered(self._stays_apart, 2 * remembered)
        self.halves = _Remembered(lambda text: self._merged(text)[1], remembered)

    @classmethod
    def from_model(cls, model: bytes) -> Transducer:
        """From the content of a ``.model`` file whose normaliser maps no characters."""
        pieces, kind, prefix_blank = [], _UNIGRAM, True
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                pieces.append(Piece(piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, 1)))
            elif field == 2:
                kind = dict(_fields(value)).get(3, _UNIGRAM)
            elif field == 3:
                rules = dict(_fields(value))
                prefix_blank = bool(rules.get(3, 1))
                if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1):
                    raise ValueError("the model's normaliser changes characters, which this transducer does not")
        if kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and byte-pair models can be compiled")
        return cls(pieces, kind == _BPE, prefix_blank)

    def normalise(self, text: str) -> str:
        return (BLANK if self.prefix_blank and text else "") + text.replace(" ", BLANK)

    def encode(self, text: str) -> bytes:
        """Ids of the cheapest path as 32-bit little-endian integers."""
        return b"".join(map(self.known.__getitem__, self.parts.findall(self.normalise(text))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix_blank and text.startswith(" ") else text

    def _cheapest_path(self, part: str) -> bytes:
        """Shortest path through the lattice of one part of a text."""
        if part not in self.ids and len(part) == 1:
            return self._fallback(part)
        cost = [0.0] + [math.inf] * len(part)
        last = [-1] * (len(part) + 1)
        joins = self.joins if self.merges else None
        for end, (piece, size, weight) in self.arcs.iter(part):
            end += 1
            start = end - size
            total = cost[start] + weight
            if total < cost[end] and (joins is None or not start or joins[last[start], piece]):
                cost[end], last[end] = total, piece
        ids, at = [], len(part)
        while at:
            ids.append(last[at])
            at -= len(self.texts[last[at]])
        return struct.pack(f"<{len(ids)}i", *reversed(ids))

    def _fallback(self, char: str) -> bytes:
        """The byte pieces of a character, or the unknown piece where the model has none."""
        ids = [self.bytes.get(b, self.unknown) for b in char.encode("utf-8", "replace")] if self.bytes else [self.unknown]
        return struct.pack(f"<{len(ids)}i", *ids)

    def _merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """What merging the characters of a text leaves, and the two parts of the last merge."""
        symbols, last = list(text), (text, "")
        while len(symbols) > 1:
            best, at = -math.inf, -1
            for k in range(len(symbols) - 1):
                piece = self.ids.get(symbols[k] + symbols[k + 1], -1)
                if piece >= 0 and self.scores[piece] > best:
                    best, at = self.scores[piece], k
            if at < 0:
                break
            last = (symbols[at], symbols[at + 1])
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols, last

    def _stays_apart(self, pair: tuple[int, int]) -> bool:
        """Do merges of the joined text of two pieces end in these two?

        Merges run from the best score to the worst, the leftmost first. Undoing
        them from the last one back shows what stood at the border at any time;
        the pieces stay apart unless the two symbols there could merge earlier.
        """
        first, second = self.texts[pair[0]], self.texts[pair[1]]
        if second[0] == BLANK:  # runs of blanks have pieces of equal score
            return self._merged(first + second)[0] == [first, second]
        ids, scores, next_score, next_is_left = self.ids, self.scores, -math.inf, True
        while True:
            joined = ids.get(first + second, -1)
            if joined >= 0 and (scores[joined] > next_score or scores[joined] == next_score and not next_is_left):
                return False
            if len(first) == 1 == len(second):
                return True
            left = scores[ids[first]] if len(first) > 1 else math.inf
            right = scores[ids[second]] if len(second) > 1 else math.inf
            next_is_left = left < right
            if next_is_left:
                next_score, first = left, self.halves[first][1]
            else:
                next_score, second = right, self.halves[second][0]

class _Remembered(dict):
    """Results by argument; forgotten altogether when there are too many."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


@functools.lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model, compiled once in each process."""
    return Transducer.from_model(model)
