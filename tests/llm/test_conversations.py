"""Repairs of conversations. All turns are made up."""

from __future__ import annotations

import heapq
import random

from ticktape.llm.conversation_repair import conversation_digests, judge_conversations, repair_turns
from ticktape.llm.turn_tables import NEXT, SYMBOLS, WRITTEN, tables


def cheapest(rows: str) -> tuple[int, str]:
    """Shortest path over all edits; of equally short ones the first in sorting order."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        written = NEXT[state][WRITTEN[state]]
        heapq.heappush(heap, (cost + 3, edits + "I", i, written))
        if i < len(rows):
            extra = 3 * (rows[i] in "SUA!")
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if rows[i] != "x":
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, written))
                if rows[i].lower() in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, NEXT[state][rows[i].lower()]))


def test_edits_equal_a_search_of_all():
    rng = random.Random(1)
    for _ in range(3000):
        rows = "".join(rng.choice(SYMBOLS + "uauaua") for _ in range(rng.randint(0, 13)))
        assert tables().repair(rows) == cheapest(rows), rows


def test_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "user", "Hi?"), (1, 4, "assistant", "Hello"), (2, None, "assistant", None),
            (3, 0, "user", "Who?"), (3, 1, "user", "Me!"), (4, 5, "tool", "Done. \n"), (4, 6, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    verdicts = judge_conversations(turns, spark.createDataFrame([(1,), (5,), (5,)], "conv_id long"))
    assert {r[0]: tuple(r)[1:] for r in verdicts.collect()} == {
        1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 3, "KR"), 4: (0, 0, 0, 0, 1, 3, "RK"), 5: (0, 0, 0, 0, 0, 0, "")}
    repaired = repair_turns(turns, verdicts)
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello"), (3, 0, "user", "Who?"), (3, 1, "assistant", "Me!"),
        (4, 0, "user", "Done. \n"), (4, 1, "assistant", "Yes.")]
    assert {r["conv_id"] for r in conversation_digests(repaired).collect()} == {1, 3, 4}
    assert judge_conversations(turns.limit(0)).count() == 0
