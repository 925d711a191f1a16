"""Boolean trigram queries that every text matched by a regular expression satisfies."""

from __future__ import annotations

from itertools import product
from re import _constants as ops
from re import _parser as parser

# A query is a set of alternatives, each a set of trigrams that a text must hold together.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """Query of ``pattern`` over lower-case text; ``ANYTHING`` if no trigram is sure to occur."""
    strings, query = _sequence(parser.parse(pattern))
    query = _both(query, _of_strings(strings)) if strings is not None else query
    return ANYTHING if frozenset() in query else query


def _of_strings(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(one: Query, other: Query) -> Query:
    return frozenset(a | b for a, b in product(one, other))


def _sequence(items) -> tuple[set[str] | None, Query]:
    """All strings that ``items`` match, if few, and the query of what is beyond these."""
    strings, query, whole = {""}, ANYTHING, True
    for item in items:
        part, needs = _item(*item)
        if part is not None and len(strings) * len(part) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, part)}
        else:
            query = _both(_both(query, _of_strings(strings)), needs if part is None else _of_strings(part))
            strings, whole = {""}, False
    return (strings, query) if whole else (None, _both(query, _of_strings(strings)))


def _item(kind, value) -> tuple[set[str] | None, Query]:
    if kind is ops.LITERAL:
        return {chr(value).lower()}, ANYTHING
    if kind is ops.SUBPATTERN:
        return _sequence(value[-1])
    if kind is ops.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), ANYTHING
        return None, frozenset().union(*(needs if strings is None else _of_strings(strings) for strings, needs in parts))
    if kind in (ops.MAX_REPEAT, ops.MIN_REPEAT):
        least, most, inner = value
        strings, needs = _sequence(inner)
        if most == 1 and least == 0 and strings is not None:
            return {"", *strings}, ANYTHING
        if least:
            return None, needs if strings is None else _of_strings(strings)
    return None, ANYTHING
