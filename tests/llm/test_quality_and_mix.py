"""Quality rules and source mixing."""

from __future__ import annotations

import random
from collections import Counter

import corpus

from ticktape.llm.line_quality import judge_documents, keep_good_documents
from ticktape.llm.source_mixing import mix_sources, plan_mix, share_out, with_copies


def test_measures_and_base_rules(spark):
    text = "a b c a b c d\n a | b #\n\na | b #\n a | b #"
    rows = corpus.odd_rows() + [(20, text, "a"), (21, corpus.sentence(random.Random(1), 60), "a")]
    got = {r["doc_id"]: r for r in judge_documents(corpus.table(spark, rows)).collect()}
    r = got[20]
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (19, 19, 6, 1, 18)
    assert {i for i, r in got.items() if r["base_failed"]} == {1, 2, 3, 4, 5, 8, 9, 10, 20}
    assert got[21]["kept"] and got[6]["kept"]


def test_boilerplate_is_told_from_copies(spark):
    rng = random.Random(2)
    menu = [corpus.sentence(rng, 15) for _ in range(12)]
    rows = [(i, "\n".join([*rng.sample(menu, 5), corpus.sentence(rng, 5)]), "shop") for i in range(400)]
    rows += [(500 + i, "\n".join(rng.sample(menu, 5)) + "\n" + "\n".join(corpus.sentence(rng, 20) for _ in range(10)), "shop") for i in range(5)]
    story = [corpus.sentence(rng, 20) for _ in range(12)]
    for i in range(80):  # near copies: one line changed in each
        lines = list(story)
        lines[rng.randrange(12)] = corpus.sentence(rng, 20)
        rows.append((600 + i, "\n".join(lines), "shop"))
    kept = {r["doc_id"] for r in keep_good_documents(corpus.table(spark, rows)).collect()}
    assert not any(i < 400 for i in kept), "documents that hold little but menu lines go"
    assert kept == {i for i, _, _ in rows if i >= 400}


def test_a_fixed_menu_is_boilerplate(spark):
    rng = random.Random(5)
    for n_menu, n_own in ((5, 1), (8, 2)):
        menu = [corpus.sentence(rng, 15) for _ in range(n_menu)]
        rows = [(i, "\n".join([*menu, *(corpus.sentence(rng, 5) for _ in range(n_own))]), "shop") for i in range(120)]
        rows += [(500 + i, "\n".join([*menu, *(corpus.sentence(rng, 20) for _ in range(12))]), "shop") for i in range(5)]
        rows += [(600 + i, "\n".join(f"{line} again" for line in menu), "shop") for i in range(60)]  # copies, for deduplication
        got = {r["doc_id"]: r for r in judge_documents(corpus.table(spark, rows)).collect()}
        assert all(r["boilerplate_words"] == (15 * n_menu if i < 600 else 0) for i, r in got.items())
        assert {i for i, r in got.items() if r["kept"]} == {i for i in got if i >= 500}


def test_kept_documents_lose_their_boilerplate(spark):
    rng = random.Random(6)
    menu = [corpus.sentence(rng, 6) for _ in range(3)]
    own = {i: [corpus.sentence(rng, 30), "", corpus.sentence(rng, 30)] for i in range(60)}
    rows = [(i, "\n".join([menu[0].upper(), *text, f" {menu[1]}", menu[2]]), "shop") for i, text in own.items()]
    rows.append((100, "\n".join([menu[0], *own[0]]), "another source"))
    kept = {r["doc_id"]: r for r in keep_good_documents(corpus.table(spark, rows)).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {i: "\n".join(text) for i, text in own.items()} | {100: rows[-1][1]}
    assert all(r["n_chars"] == len(r["text"]) for r in kept.values())


def test_shares_stop_at_the_greatest_rate():
    assert share_out([10, 100, 100], [5, 2, 1], 315, 2) == [20.0, 590 / 3, 295 / 3]
    assert sum(share_out([1, 5, 9], [5, 2, 1], 22.5, 2)) == 22.5


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, corpus.sentence(rng, int(rng.lognormvariate(4, 1)) + 1), rng.choice(["a", "a", "b", "c", None])) for i in range(1500)]
    rows += [(2000, None, "a"), (2001, "", "empty"), (2002, corpus.sentence(rng, 3000), "b")]
    docs = corpus.table(spark, rows)
    result = with_copies(docs, plan_mix(docs)).collect()
    assert len(result) == len(rows)
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in result:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items()), (taken, target)
    again = with_copies(docs.repartition(7), plan_mix(docs.repartition(7))).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in result}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == {r["doc_id"]: r["copies"] for r in result if r["taken"]}


def test_few_long_documents_come_near_their_target(spark):
    text = " ".join(["word"] * 1000)
    docs = corpus.table(spark, [(i, text, s) for s, ids in (("a", range(20)), ("b", range(100, 120))) for i in ids])
    for weights, share in (((1, 3), 0.8), ((2, 3), 1.25)):
        taken, target = Counter(), {}
        for r in with_copies(docs, plan_mix(docs, weights=weights, total_share=share)).collect():
            taken[r["doc_id"] < 100] += r["taken"]
            target[r["doc_id"] < 100] = r["target"]
        assert all(abs(taken[s] - t) <= 500 for s, t in target.items()), (taken, target)


def test_empty_tables(spark):
    empty = corpus.table(spark, [])
    assert judge_documents(empty).count() == 0
    assert with_copies(empty, plan_mix(empty)).count() == mix_sources(empty).count() == 0
