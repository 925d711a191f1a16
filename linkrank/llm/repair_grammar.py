"""Cheapest edits that give a conversation a valid order of roles, by parsing its turns.

A valid conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn.  Its states are: 0 nothing yet, 1 after the system turn, 2 after a user's, 3
after an assistant's.  The grammar, in Chomsky normal form, has one nonterminal for each pair of
states, which stands for the turns that lead from the first to the second::

    (p, q) -> (p, r) (r, q)         for every state r
    (p, q) -> one turn, edited      for every edit that leads from p to q

A span's cells hold, for each nonterminal, the cheapest edits as ``(cost, audit)``, ties going to
the audit that comes first in ASCII order.  Insertions are closed over in the cells of single
turns.  Whatever r a longer span is cut at, some state holds there, so one cut gives the same best
cells as trying all: spans are combined bottom-up, each length from two spans of half of it.

Comparing audits part by part is exact: of two equally cheap audits of one span none begins with
the other, as what follows could only be insertions, which cost.
"""

from __future__ import annotations

from functools import lru_cache

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Where each role's turn leads from a state.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES = range(4)
START, ENDS = 0, (0, 3)

Cells = dict[tuple[int, int], tuple[int, str]]


def _cheapest(options: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for span, edits in options:
        if span not in cells or edits < cells[span]:
            cells[span] = edits
    return cells


def combined(left: Cells, right: Cells) -> Cells:
    """Cells of a span that is cut into two."""
    return _cheapest(
        [((p, q), (cost + more, audit + rest)) for (p, r), (cost, audit) in left.items() for (s, q), (more, rest) in right.items() if r == s]
    )


def _insertions() -> Cells:
    """Cells of the empty span: any number of inserted user and assistant turns."""
    single = [((p, q), (INSERT_COST, INSERT)) for role in "ua" for p, q in STEPS[role].items()]
    cells = _cheapest([((p, p), (0, "")) for p in STATES] + single)
    while (longer := combined(cells, cells)) != cells:
        cells = longer
    return cells


INSERTED = _insertions()


@lru_cache(maxsize=1024)
def turn_cells(role: str, fault: str) -> Cells:
    """Cells of one turn; blank (``b``) and duplicate (``d``) ones can only be deleted."""
    edits = [((p, p), (DELETE_COST, DELETE)) for p in STATES]
    if fault not in "bd":
        late = TRUNCATED_COST if fault == "t" else 0
        edits += [((p, q), (late, KEEP)) for p, q in STEPS.get(role, {}).items()]
        edits += [((p, q), (late + REROLE_COST, REROLE)) for to in "ua" for p, q in STEPS[to].items()]
    return combined(combined(INSERTED, _cheapest(edits)), INSERTED)


@lru_cache(maxsize=100_000)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the best repair of turns with these roles (initials) and faults."""
    spans = [turn_cells(role, fault) for role, fault in zip(roles, faults)] or [INSERTED]
    while len(spans) > 1:
        pairs = [combined(left, right) for left, right in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][START, end] for end in ENDS if (START, end) in spans[0])


def new_roles(roles: str, audit: str) -> list[str | None]:
    """Role that each edit of ``audit`` gives its turn; None where it keeps or deletes it."""
    given, state, turns = [], START, iter(roles)
    for edit in audit:
        role = None if edit == INSERT else next(turns)
        if edit == DELETE:
            given.append(None)
            continue
        if edit != KEEP:
            role = "a" if state == 2 else "u"
        state = STEPS[role][state]
        given.append(None if edit == KEEP else {"u": "user", "a": "assistant"}[role])
    return given
