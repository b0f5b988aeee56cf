"""The piece transducer against the reference implementation of its models and against all segmentations."""

from __future__ import annotations

import os
import random

import corpus
import numpy as np
import pytest
import sentencepiece

from ticktape.llm.piece_transducer import BLANK, Piece, Transducer
from ticktape.llm.tokens import default_model, encode_documents


def ids(pieces: Transducer, text: str) -> list[int]:
    return np.frombuffer(pieces.encode(text), "<i4").tolist()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_byte_pair_model_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    with open(default_model(), "rb") as model:
        pieces = Transducer.from_model(model.read())
    rng = random.Random(1)
    signs = ["the", "ing", "tion", " ", "  ", "\n", "\t", "é", "ß", "日本", "𝕏", BLANK, "0", "12", ".", "a", "e", "n", "Th", "\x00"]
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 40)))
        assert ids(pieces, text) == library.encode(text), repr(text)
        assert pieces.decode(library.encode(text)) == library.decode(library.encode(text))
    rows = corpus.odd_rows()
    got = encode_documents(corpus.table(spark, rows)).collect()
    assert len(got) == len(rows) and all(r["restored"] for r in got)
    assert {(r["doc_id"], tuple(r["token_ids"])) for r in got} == {(i, tuple(library.encode(t or ""))) for i, t, _ in rows}
    assert encode_documents(corpus.table(spark, [])).count() == 0


def test_unigram_model_takes_the_cheapest_path():
    rng = random.Random(2)
    texts = {BLANK, "a", "b", "c"} | {"".join(rng.choice("abc") for _ in range(rng.randint(2, 4))) for _ in range(15)} | {BLANK + "a", BLANK + "bc"}
    cost = {t: rng.uniform(1, 6) for t in sorted(texts)}
    pieces = Transducer([Piece("<unk>", 0, 2)] + [Piece(t, -c, 1) for t, c in cost.items()], merges=False)

    def cheapest(text):
        best = [0.0] + [float("inf")] * len(text)
        for j in range(1, len(text) + 1):
            best[j] = min(best[i] + cost.get(text[i:j], float("inf")) for i in range(j))
        return best[-1]

    for _ in range(300):
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 12)))
        found = ids(pieces, text)
        assert sum(cost[pieces.texts[i]] for i in found) == pytest.approx(cheapest(pieces.normalise(text)))
        assert pieces.decode(found) == text
    assert ids(pieces, "a?")[-1] == 0
