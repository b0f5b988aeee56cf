"""Byte-level byte-pair encoding: speculate, verify, and merge only where the guess fails.

A word's encoding is what merging its bytes by rank leaves. Taking the longest
token from the left is a fast guess at it. The guess is right exactly when every
token is what merges make of its own bytes, and no two neighbours would have
exchanged bytes while merging; both are tested for many words at once. The few
words that fail are merged step by step.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm.common import documents
from ticktape.llm.shingles import text_groups

#: Words as the byte-level tokenizers cut them.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+")
#: A blank before anything but white space always starts a word.
_CUT = re.compile(r"(?= \S)")
#: About the bytes of memory that encoded pieces of text may take in one process.
_REMEMBERED = 200_000_000
_PER_PIECE = 250
#: Bytes from which words are merged one by one, with a heap.
_SHORT = 40


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself where printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _packed(ids: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
    """The ids of each word, which ``word`` numbers in order, as 32-bit little-endian integers."""
    packed = ids.astype("<u4").tobytes()
    return [packed[a:b] for a, b in pairwise((4 * np.searchsorted(word, np.arange(words + 1))).tolist())]


class BytePairs:
    """Encodes and decodes with one vocabulary, in the JSON format of the tokenizers library."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = dict(enumerate(letters))
        self.of_letter = {c: vocab[c] for c in letters}
        code = {ord(c): b for b, c in enumerate(letters)}
        self.output = [b""] * (1 + max(*vocab.values(), *self.special.values(), 0))
        for text, i in vocab.items():
            self.output[i] = text.translate(code).encode("latin-1")
        for text, i in self.special.items():
            self.output[i] = text.encode()
        self.special_parts = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

        halves = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = [vocab[a + b] for a, b in halves]
        pairs = [(vocab[a], vocab[b]) for a, b in halves]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(pairs)))}
        size = len(self.output)
        self.born = np.full(size, -1)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for rank in reversed(range(len(pairs))):
            i = self.merged[rank]
            self.born[i], self.left[i], self.right[i] = rank, *pairs[rank]
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.fromiter(self.ranks.values(), np.int64)[order], len(pairs))
        if any(self.born[a] >= rank or self.born[b] >= rank for rank, (a, b) in enumerate(pairs)):
            raise ValueError("the vocabulary merges tokens before it makes them")

        # Tokens that merging their own bytes yields; others never occur.
        whole = self.born < 0
        apart = self._apart(self.left, self.right, joined=True)
        for i in self.merged:
            whole[i] = apart[i] and whole[self.left[i]] and whole[self.right[i]]
        self.whole = whole
        self.longest = ahocorasick.Automaton()
        for text, i in vocab.items():
            self.longest.add_word(text, i)
        self.longest.make_automaton()
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank at which each two tokens merge; the number of merges where they never do."""
        key = first << 32 | second
        place = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place], len(self.merged))

    def _apart(self, first: np.ndarray, second: np.ndarray, joined: bool = False) -> np.ndarray:
        """For pairs of tokens: do merges of their joined bytes keep their border? With ``joined``, until they merge themselves.

        Undoing the merges inside both tokens, the latest first, shows what stood
        at the border at any time. The border falls if the two there merge
        before either merges with its other neighbour; of equal merges, the
        leftmost comes first.
        """
        never = len(self.merged)
        apart = np.ones(len(first), bool)
        at = np.arange(len(first))
        x, y = first.copy(), second.copy()
        x_gone, y_gone = np.full(len(x), never), np.full(len(x), never)
        while len(at):
            if not joined:
                rank = self._ranks(x, y)
                falls = (rank < never) & (rank < x_gone) & (rank <= y_gone)
                apart[at[falls]] = False
            else:
                falls, joined = np.zeros(len(at), bool), False
            in_x = self.born[x] > self.born[y]
            goes_on = ~falls & ((self.born[x] >= 0) | (self.born[y] >= 0))
            x_gone, y_gone = np.where(in_x, self.born[x], x_gone), np.where(in_x, y_gone, self.born[y])
            x, y = np.where(in_x, self.right[x], x), np.where(in_x, y, self.left[y])
            at, x, y, x_gone, y_gone = (v[goes_on] for v in (at, x, y, x_gone, y_gone))
        return apart

    def merge(self, ids: list[int]) -> list[int]:
        """Merges neighbours by rank, the leftmost first among equals, until none is left to merge."""
        ids, n, ranks = ids.copy(), len(ids), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(ranks[pair], i, pair) for i, pair in enumerate(pairwise(ids)) if pair in ranks]
        heapify(waiting)
        while waiting:
            rank, i, pair = heappop(waiting)
            j = after[i]
            if j == n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (new := (ids[k], ids[after[k]])) in ranks:
                    heappush(waiting, (ranks[new], k, new))
        return [i for i in ids if i >= 0]

    def merge_short(self, texts: list[str]) -> list[bytes]:
        """``merge`` for many short words: each round merges one pair of every word."""
        ids = np.fromiter(map(self.of_letter.__getitem__, "".join(texts)), np.int64)
        word = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        merged = np.array(self.merged)
        while len(ids):
            rank = np.where(word[1:] == word[:-1], self._ranks(ids[:-1], ids[1:]), len(merged))
            at = np.flatnonzero(rank < len(merged))
            first = np.full(len(texts), np.iinfo(np.int64).max)
            np.minimum.at(first, word[at], rank[at] << 32 | at)
            first = first[first < np.iinfo(np.int64).max]
            if not len(first):
                break
            ids[first & 0xFFFFFFFF] = merged[first >> 32]
            stays = np.ones(len(ids), bool)
            stays[(first & 0xFFFFFFFF) + 1] = False
            ids, word = ids[stays], word[stays]
        return _packed(ids, word, len(texts))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit little-endian integers."""
        texts = [w.encode("utf-8", "replace").decode("latin-1").translate(self.letters) for w in words]
        found = np.fromiter(self.longest.iter_long("\n".join(texts)), [("end", np.int64), ("id", np.int64)])
        ids = found["id"]
        ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
        word = np.searchsorted(ends, found["end"], "right")
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, place = np.unique(ids[inside] << 32 | ids[inside + 1], return_inverse=True)
        apart = self._apart(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = np.union1d(word[inside[~apart[place]]], word[~self.whole[ids]])
        out = _packed(ids, word, len(texts))
        short = [i for i in failed.tolist() if len(texts[i]) < _SHORT]
        for i, packed in zip(short, self.merge_short([texts[i] for i in short])):
            out[i] = packed
        for i in failed.tolist():
            if len(texts[i]) >= _SHORT:
                out[i] = np.array(self.merge([self.of_letter[c] for c in texts[i]]), "<u4").tobytes()
        return out

    def _pieces(self, text: str) -> list[str]:
        out, at = [], 0
        for special in self.special_parts.finditer(text):
            out += [*_CUT.split(text[at:special.start()]), special[0]]
            at = special.end()
        return out + _CUT.split(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit little-endian integers."""
        if self.size > _REMEMBERED:
            self.known.clear()
            self.size = 0
        pieces = [self._pieces(t) for t in texts]
        new = [p for p in set().union(*pieces).difference(self.known) if p not in self.special]
        words = [WORDS.findall(p) for p in new]
        of_words = list(set().union(*words).difference(self.known))
        self.known.update(zip(of_words, self.encode_words(of_words)))
        self.known.update({p: b"".join(map(self.known.__getitem__, ws)) for p, ws in zip(new, words) if len(ws) != 1})
        self.known.update({p: np.array([i], "<u4").tobytes() for p, i in self.special.items()})
        self.size += sum(map(len, new)) + _PER_PIECE * (len(new) + len(of_words))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.output.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def compiled(spec: bytes) -> BytePairs:
    """The vocabulary of a file's content, compiled once in each process."""
    return BytePairs(json.loads(spec))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens and token_ids, packed as 32-bit little-endian integers.

    Equal to the tokenizers library with the same file, but for letters that
    Unicode added after the library's release. NULL and empty texts have no
    tokens; the strings of special tokens become those tokens.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(vocabulary or default_vocabulary()).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = compiled(spec.value)
        for batch in batches:
            for row, data, ends in text_groups(batch.column(1)):
                raw = data.tobytes()
                ids = pairs.encode([raw[a:b].decode("utf-8", "replace") for a, b in pairwise([0, *ends.tolist()])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + len(ids)], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with their text as ``decoded``."""
    spec = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary or default_vocabulary()).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = compiled(spec.value)
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                texts = [pairs.decode(ids) for ids in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "token_ids").mapInArrow(
        decode, "doc_id long, n_tokens long, token_ids binary, decoded string")


def encode_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return decode_texts(encode_texts(documents(spark, tables_dir))).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
