"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import corpus
import corpus_pipeline
import pytest

from ticktape.llm.components import connected_components
from ticktape.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ticktape.llm.near_dedup import banding, drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = WORD.findall(low)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def near_rows():
    """Chains of edits, so that the ends of a component are far apart, and copies with other letters or blanks."""
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = corpus.sentence(rng, rng.choice([3, 6, 40, 150])).split()
        for _ in range(rng.choice([1, 2, 12])):
            rows.append((len(rows), " ".join(words).upper() if rng.random() < 0.2 else "  ".join(words), "a"))
            for _ in range(max(1, len(words) // 80)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    rng.shuffle(rows)
    return rows


def test_exact_duplicates(spark):
    rows = corpus.odd_rows()
    got = {r["doc_id"]: r for r in exact_duplicates(corpus.table(spark, rows), digest=True).collect()}
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    for i, text, _ in rows:
        same = groups[text or ""]
        want = (max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == want
    kept = drop_exact_duplicates(corpus.table(spark, rows))
    assert kept.columns == corpus.table(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {max(g) for g in groups.values()}


def test_near_duplicates(spark):
    rows = near_rows() + [(i + 1000, t, s) for i, t, s in corpus.odd_rows()]
    sets = {i: shingles(t) for i, t, _ in rows}
    least = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    got = near_duplicates(corpus.table(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {(i, len(s), least[i], i == least[i]) for i, s in sets.items()}
    kept = drop_near_duplicates(corpus.table(spark, rows)).collect()
    assert {r["doc_id"] for r in kept} == {i for i in sets if least[i] == i}


def test_training_data_holds_no_copies_from_80_percent_on(spark):
    rng = random.Random(8)
    words = corpus.sentence(rng, 204, "abcdefghijklmnop").split()
    edited = [*words[:182], *corpus.sentence(rng, 22, "qrstuvwxyz").split()]
    rows = [(1, " ".join(words), "a"), (2, " ".join(edited), "a"), (3, corpus.sentence(rng, 200), "a")]
    a, b = shingles(rows[0][1]), shingles(rows[1][1])
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    kept = dict(corpus_pipeline.STAGES)["near_copies"](spark, corpus.table(spark, rows), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("percent", [30, 50, 70, 80, 85, 95, 100])
def test_bands_find_pairs_at_the_least_similarity(percent):
    bands, rows = banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1.01e-6


def test_components_of_a_long_path(spark):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 60)} | {101: 100}


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, drop_exact_duplicates, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(corpus.table(spark, [])).count() == 0
