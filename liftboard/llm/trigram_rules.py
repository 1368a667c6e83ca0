"""Boolean trigram queries derived from regular expressions.

Every text that a pattern can match also satisfies the pattern's query; the
reverse need not hold. A query is a list of clauses that must all hold; a
clause is a list of alternatives, and one of them must have all its trigrams in
the text. A pattern without mandatory trigrams has no clauses. Texts and
patterns are compared with A-Z lower-cased.
"""

from __future__ import annotations

from re import _constants as C
from re import _parser

# Sets of possible strings are followed up to this size.
MOST_STRINGS = 64
MOST_CHARACTERS = 4

Clause = list[frozenset[bytes]]


def trigram_query(pattern: str, flags: int = 0) -> list[Clause]:
    """The clauses that every text matching ``pattern`` satisfies."""
    strings, clauses = _sequence(_parser.parse(pattern, flags))
    return clauses + _clause(strings)


def _clause(strings: set[str] | None) -> list[Clause]:
    """One of ``strings`` occurs: a clause, if each of them has a trigram."""
    folded = {s.encode().lower() for s in strings or {""}}
    if min(map(len, folded)) < 3:
        return []
    return [[frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in sorted(folded)]]


def _sequence(items) -> tuple[set[str] | None, list[Clause]]:
    """Strings that the items match, or None if there are too many, and clauses."""
    run, whole, clauses = {""}, True, []
    for op, value in items:
        strings, more = _item(op, value)
        clauses += more
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            clauses += _clause(run)
            run, whole = strings or {""}, False
    return (run, clauses) if whole else (None, clauses + _clause(run))


def _item(op, value) -> tuple[set[str] | None, list[Clause]]:
    if op is C.LITERAL:
        return {chr(value).lower() if value < 128 else chr(value)}, []
    if op is C.IN:
        if all(kind is C.LITERAL for kind, _ in value) and len(value) <= MOST_CHARACTERS:
            return {s for kind, x in value for s in _item(kind, x)[0]}, []
        return None, []
    if op is C.SUBPATTERN:
        return _sequence(value[-1])
    if op is C.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        strings = [s for s, _ in parts]
        if None not in strings and sum(map(len, strings)) <= MOST_STRINGS:
            return set().union(*strings), []
        return None, []
    if op in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
        least, most, part = value
        strings, clauses = _sequence(part)
        if strings is not None and (least, most) == (0, 1):
            return strings | {""}, []
        return None, clauses + _clause(strings) if least else []
    if op in (C.AT, C.ASSERT, C.ASSERT_NOT):
        return {""}, []
    return None, []
