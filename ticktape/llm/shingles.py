"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

A document's set holds its distinct shingles of five words, letters A-Z in lower
case; with fewer words, the whole sequence is its one shingle. Two different
shingles of a corpus share a hash with a probability of about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts are hashed in groups of about this many bytes, which bounds memory; a longer text is a group of its own.
GROUP_BYTES = 1 << 20

_U = np.uint64
_rng = np.random.default_rng(20240229)
_LETTER = _rng.integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 1 << 64)
_PLACE = _rng.integers(1, 1 << 63, WIDTH, dtype=_U) * _U(2) + _U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.cumprod(out, dtype=_U)


def word_places(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all words in ``data``, whose texts end at ``ends``."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    opens = ends[(ends > 0) & (ends < len(data))]
    first[opens] = ~space[opens]
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data``, whose texts end at ``ends``, and the number of words up to each text's end."""
    starts, stops = word_places(data, ends)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_LETTER[data] * _powers(_P, len(data)), out=sums[1:], dtype=_U)
    back = _powers(_P_INVERSE, len(data))
    return mix((sums[stops] - sums[starts]) * back[starts]), np.searchsorted(starts, ends)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and end of each text, for consecutive groups of rows. NULL counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(at, at[row] + GROUP_BYTES, "right")) - 1)
        yield row, data[at[row]:at[to]], at[row + 1:to + 1] - at[row]
        row = to


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text, in order; empty without words."""
    for _, data, ends in text_groups(texts):
        if not len(data):
            yield from (np.zeros(0, _U) for _ in ends)
            continue
        words, upto = word_hashes(data, ends)
        n = max(0, len(words) - WIDTH + 1)
        grams = np.zeros(n, _U)
        for k in range(WIDTH):
            grams += words[k:k + n] * _PLACE[k]
        grams = mix(grams)
        start = 0
        for stop in upto:
            if stop - start >= WIDTH:
                yield np.unique(grams[start:stop - WIDTH + 1])
            elif stop > start:
                short = words[start:stop]
                yield mix(np.array([(short * _PLACE[:len(short)]).sum(dtype=_U) + _U(len(short))], _U))
            else:
                yield np.zeros(0, _U)
            start = stop
