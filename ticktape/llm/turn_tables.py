"""Cheapest repairs of role sequences with block tables (the method of the Four Russians).

A conversation is well formed when it is empty or has an optional system turn
and then pairs of a user and an assistant turn. Reading rows from the last to
the first, the only thing to remember is what the rest costs from each state of
that form. Up to a common amount, few such cost vectors occur, so the step over
every block of rows is precomputed: a conversation takes one lookup per block.
The blocks are then expanded in order, and among equally cheap edits the one
whose letter sorts first is taken.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import numpy as np

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3
#: States by what stands last: nothing, system, user, assistant. Turns that may follow, and the one that edits write.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
WRITTEN = ["u", "u", "a", "u"]
#: Cost of what is missing at the end of a conversation.
_END = (0, 6, 3, 0)
#: A row is its role's initial (``?`` for others), with a capital where its text is cut off; ``x`` must go.
SYMBOLS = "suaSUA?!x"
_BLOCK = 4


def symbol(initial: str, gone: bool, truncated: bool) -> str:
    if gone:
        return "x"
    if initial not in ("s", "u", "a"):
        return "!" if truncated else "?"
    return initial.upper() if truncated else initial


def _step(rest: tuple[int, ...], row: str) -> tuple[list[int], list[str]]:
    """Cost from each state with one row more, and the first letter of the least of the cheapest edits."""
    initial, extra = row.lower(), TRUNCATED * (row in "SUA!")
    costs, letters = [0] * 4, [""] * 4
    after = [NEXT[q][WRITTEN[q]] for q in range(4)]
    options = []
    for q in range(4):
        found = [(COST[DELETE] + rest[q], DELETE)]
        if row != "x":
            found.append((COST[REROLE] + extra + rest[after[q]], REROLE))
            if initial in NEXT[q]:
                found.append((extra + rest[NEXT[q][initial]], KEEP))
        options.append(found)
        costs[q] = min(found)[0]
    for _ in range(3):  # a turn inserted before the row leaves the row to the next state
        costs = [min(costs[q], COST[INSERT] + costs[after[q]]) for q in range(4)]
    for q in range(4):
        inserted = (COST[INSERT] + costs[after[q]], INSERT)
        letters[q] = min(letter for cost, letter in [*options[q], inserted] if cost == costs[q])
    return costs, letters


class TurnTables:
    """Transitions between all cost vectors that occur, for single rows and for blocks of rows."""

    def __init__(self):
        vectors, steps, self.letters = {_END: 0}, [], []
        for rest in (found := [_END]):
            row_steps, row_letters = [], []
            for row in SYMBOLS:
                costs, letters = _step(rest, row)
                vector = tuple(c - min(costs) for c in costs)
                if vector not in vectors:
                    vectors[vector] = len(vectors)
                    found.append(vector)
                row_steps.append((vectors[vector], min(costs)))
                row_letters.append(letters)
            steps.append(row_steps)
            self.letters.append(row_letters)
        self.vectors = found
        self.rows = [[v for v, _ in s] for s in steps]
        one = np.array(steps)  # vector, symbol -> vector before, added cost
        to, cost = one[:, :, 0], one[:, :, 1]
        for _ in range(_BLOCK - 1):  # a symbol more in front
            cost = (cost[:, None, :] + one[to][:, :, :, 1].transpose(0, 2, 1)).reshape(len(found), -1)
            to = one[to][:, :, :, 0].transpose(0, 2, 1).reshape(len(found), -1)
        self.blocks = [dict(zip(map("".join, product(SYMBOLS, repeat=_BLOCK)), zip(t, c))) for t, c in zip(to.tolist(), cost.tolist())]
        self.expanded = lru_cache(1 << 16)(self._expand)

    def _expand(self, rest: int, block: str, state: int) -> tuple[str, int]:
        """Edits of a block's rows from a state on, and the state after them, when the rest costs what vector ``rest`` says."""
        after = [rest]
        for row in reversed(block):
            after.append(self.rows[after[-1]][SYMBOLS.index(row)])
        edits = []
        for row, vector in zip(block, after[-2::-1]):
            while True:
                letter = self.letters[vector][SYMBOLS.index(row)][state]
                edits.append(letter)
                if letter != DELETE:
                    state = NEXT[state][row.lower() if letter == KEEP else WRITTEN[state]]
                if letter != INSERT:
                    break
        return "".join(edits), state

    def repair(self, rows: str) -> tuple[int, str]:
        """Least cost of making the rows well formed, and its edits; of equally cheap ones, those that sort first."""
        first = len(rows) % _BLOCK
        blocks = [rows[:first]] * (first > 0) + [rows[i:i + _BLOCK] for i in range(first, len(rows), _BLOCK)]
        rests, vector, total = [], 0, 0
        for block in reversed(blocks):
            rests.append(vector)
            if len(block) == _BLOCK:
                vector, cost = self.blocks[vector][block]
                total += cost
            else:
                for row in reversed(block):
                    total += min(_step(self.vectors[vector], row)[0])
                    vector = self.rows[vector][SYMBOLS.index(row)]
        total += self.vectors[vector][0]
        edits, state = [], 0
        for block in blocks:
            letters, state = self.expanded(rests.pop(), block, state)
            edits.append(letters)
        return total, "".join(edits) + INSERT * (_END[state] // COST[INSERT])


@lru_cache(1)
def tables() -> TurnTables:
    return TurnTables()
