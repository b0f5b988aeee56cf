"""Languages, text scores and personal data."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import corpus
import numpy as np
import pandas as pd

from ticktape.llm.language_id import LanguageModel, identify_languages
from ticktape.llm.personal_data import find_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_languages_are_learnt_and_held_out_texts_recognised(spark):
    rng = random.Random(1)
    letters = {"en": "abcdethinos", "de": "abcdeßüschn", "fr": "éèaoulqdent", "es": "ñóaosdelrci", "xx": "жзикабвгде"}
    texts = [(lang, corpus.sentence(rng, rng.randint(8, 60), chars)) for lang, chars in letters.items() for _ in range(60)]
    rows = [(t, lang) for lang, t in texts[::2]] + [("no label", None), (None, "en"), ("", "de")]
    model = LanguageModel(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    held = [(i, t, None) for i, (_, t) in enumerate(texts[1::2])] + [(900, None, None), (901, "123 !", None), (902, "", None)]
    got = {r["doc_id"]: r for r in identify_languages(corpus.table(spark, held), model).collect()}
    assert len(got) == len(held) and all(0 <= r["score"] <= 1 for r in got.values())
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert np.mean([got[i]["lang_pred"] == lang for i, (lang, _) in enumerate(texts[1::2])]) > 0.97
    unfit = LanguageModel(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(corpus.table(spark, held), unfit).collect()} == {"und"}


def test_personal_data(spark):
    """Numbers, addresses and names are invented."""
    rng = random.Random(4)
    rows = [(i, f"{corpus.sentence(rng, 8)} write to member {rng.choice('abc')}{i}@mail.example.com {corpus.sentence(rng, 5)}", "a") for i in range(40)]
    rows += [(100, "please Write to\nmember u-7781 now, é 12", "a"), (101, "no digits, write to", "a"), (103, "Then write to  member jsmith today", "a"), (102, "room 12 of 99", "a")]
    rows += [(200, "a@b.co_x@y.org 1.2.3.4.5.6.7.8 300.1.1.1 é 4539 1488 0343 6467 or +1 (555) 010-9999 or 4539148803436468 é +49 12", "b")]
    rows += [(300 + i, t, s) for i, t, s in corpus.odd_rows()]
    got = {r["doc_id"]: r for r in find_personal_data(corpus.table(spark, rows)).collect()}
    assert len(got) == len({i for i, _, _ in rows})
    spans = got[200]["spans"]
    assert spans == "email:0:6,email:6:14,ip:15:22,ip:23:30,card:43:62,phone:66:83"
    assert [got[200][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [2, 2, 1, 1]
    assert got[200]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert got[100]["spans"] == "identifier:23:29" and got[100]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[103]["spans"] == "identifier:22:28"
    assert all(got[i]["spans"] == "" for i in (101, 102, 301, 302, 306))
    assert find_personal_data(corpus.table(spark, [])).count() == 0


def test_fixed_patterns_equal_a_scan(spark):
    """Random texts of signs that the patterns are made of, against Python's expressions and checks."""
    rng = random.Random(7)
    signs = ["a", "b.c", "@", "x-1", ".", " ", "12", "3", "+1", "(", "255", "256", "4539148803436467", "4", "é", "\n", "_", "5678"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 40))) for _ in range(1500)]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9](?:[\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    rows = find_personal_data(corpus.table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    for r in rows:
        want = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in kinds for m in re.finditer(pattern, texts[r["doc_id"]]) if valid(m[0])]
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r["doc_id"]]
