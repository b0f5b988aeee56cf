"""Byte-pair encoding against the tokenizers library. All texts are made up."""

from __future__ import annotations

import os
import random

import corpus
import numpy as np
import pytest
import tokenizers

from ticktape.llm.byte_pairs import BytePairs, byte_letters, compiled, decode_texts, default_vocabulary, encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_equals_the_library():
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    with open(default_vocabulary(), "rb") as file:
        pairs = compiled(file.read())
    rng = random.Random(1)
    signs = ["the", "ing", "tion", " ", "  ", "\n", "\t ", "é", "ß", "日本", "𝕏", "0", "12", ".", "'s", "'", "'ll", "a", "e", "n", "Th", "\x00",
             "<|endoftext|>", "<|endo", " ", "!!", "aaaa", "----"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(rng.choice("abcdefghinorst") for _ in range(rng.randint(1, 30))) for _ in range(4000)] + ["ab" * 5000, "=" * 3001, " " * 999]
    for text, packed in zip(texts, pairs.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids(packed) == want, repr(text)
        assert pairs.decode(packed) == library.decode(want, skip_special_tokens=False) == text
    assert pairs.decode(np.array([163, 101, 50256], "<u4").tobytes()) == library.decode([163, 101, 50256], skip_special_tokens=False)


def test_guesses_that_pass_equal_merging():
    """Small random vocabularies, some with tokens that merges never make."""
    rng = random.Random(2)
    for _ in range(60):
        letters, merges = list("abc"), []
        for _ in range(rng.randint(1, 25)):
            pair = [rng.choice(letters), rng.choice(letters)]
            if "".join(pair) not in letters:
                merges.append(pair)
                letters.append("".join(pair))
        vocab = {t: i for i, t in enumerate(dict.fromkeys([*byte_letters(), *letters]))}
        pairs = BytePairs({"model": {"vocab": vocab, "merges": merges}, "added_tokens": []})
        words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(200)]
        for word, packed in zip(words, pairs.encode_words(words)):
            parts = list(word)
            while True:
                rank, at = min(((merges.index([a, b]), i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if [a, b] in merges), default=(0, -1))
                if at < 0:
                    break
                parts[at:at + 2] = ["".join(parts[at:at + 2])]
            assert ids(packed) == [vocab[p] for p in parts], (word, merges)


def test_documents_of_every_kind(spark):
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    rows = corpus.odd_rows()
    got = decode_texts(encode_texts(corpus.table(spark, rows))).collect()
    assert sorted((r["doc_id"], r["decoded"], r["n_tokens"]) for r in got) == sorted((i, t or "", len(ids(r))) for i, t, r in (
        (i, t, np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()) for i, t, _ in rows))
    assert all(ids(r["token_ids"]) == library.encode(r["decoded"], add_special_tokens=False).ids for r in got)
    assert decode_texts(encode_texts(corpus.table(spark, []))).count() == 0
