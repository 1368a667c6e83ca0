"""Limits of byte-level BPE pre-tokens, found without a regular expression.

The pattern is that of the GPT-2 family of vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character has one of ten classes, and each class is a transition function
over the ten states of a small automaton. Composing functions is associative, so
the state before every character comes from a scan: the text is folded into
rows, all rows are scanned at once column by column, and the rows' totals are
scanned after that. The few functions that compositions can give are numbered
in advance, which makes composing a table look-up.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import product

import numpy as np

# Classes of characters: letters that alone or in pairs end a contraction apart.
LETTER, STMD, RV, E, L, NUMBER, SPACE, WHITE, APOSTROPHE, OTHER = range(10)
# States: what the last character was part of.
BEGIN, IN_LETTERS, IN_NUMBERS, AFTER_SPACE, AFTER_WHITE, IN_OTHERS, OPEN, OPEN_RV, OPEN_L, CONTRACTED = range(10)

# Unicode's White_Space characters apart from the space itself.
WHITE_SPACE = [
    *range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.array([major.get(unicodedata.category(chr(x))[0], OTHER) for x in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = WHITE
    for letters, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L), (" ", SPACE), ("'", APOSTROPHE)):
        table[[ord(x) for x in letters]] = kind
    return table


def _next_state(state: int, kind: int) -> int:
    if kind == APOSTROPHE:
        return IN_OTHERS if state in (AFTER_SPACE, IN_OTHERS, OPEN) else OPEN
    if kind > L:
        return {NUMBER: IN_NUMBERS, SPACE: AFTER_SPACE, WHITE: AFTER_WHITE, OTHER: IN_OTHERS}[kind]
    special = {(OPEN, STMD): CONTRACTED, (OPEN, RV): OPEN_RV, (OPEN, L): OPEN_L, (OPEN_RV, E): CONTRACTED, (OPEN_L, L): CONTRACTED}
    return special.get((state, kind), IN_LETTERS)


def _begins(state: int, kind: int) -> bool:
    """Whether a character begins a pre-token, as far as the characters up to it tell."""
    if state in (BEGIN, AFTER_WHITE, CONTRACTED) or kind in (SPACE, WHITE):
        return kind not in (SPACE, WHITE) or state not in (AFTER_SPACE, AFTER_WHITE)
    if state == AFTER_SPACE:
        return False
    if kind <= L:
        return state in (IN_NUMBERS, IN_OTHERS) or state == OPEN and kind != STMD
    return state != {NUMBER: IN_NUMBERS}.get(kind, IN_OTHERS) and not (state == OPEN and kind != NUMBER)


@cache
def _machine():
    """Function number of each class, the same restarted at BEGIN, compositions, values, and begin flags."""
    step = [tuple(_next_state(s, kind) for s in range(10)) for kind in range(10)]
    restart = [(_next_state(BEGIN, kind),) * 10 for kind in range(10)]
    numbers = {f: k for k, f in enumerate(dict.fromkeys([tuple(range(10)), *step, *restart]))}
    then = lambda f, g: tuple(g[x] for x in f)
    while True:
        new = {then(f, g) for f, g in product(numbers, numbers)} - numbers.keys()
        if not new:
            break
        numbers |= {f: len(numbers) + k for k, f in enumerate(sorted(new))}
    table = np.array([[numbers[then(f, g)] for g in numbers] for f in numbers], np.uint8)
    begins = np.array([[_begins(s, kind) for kind in range(10)] for s in range(10)])
    return np.array([numbers[f] for f in step], np.uint8), np.array([numbers[f] for f in restart], np.uint8), table, np.array(list(numbers), np.uint8), begins


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """The composition of all functions up to each place."""
    if len(functions) < 64:
        out = functions.copy()
        for k in range(1, len(out)):
            out[k] = compose[out[k - 1], out[k]]
        return out
    width = int(len(functions) ** 0.5)
    rows = -(-len(functions) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    flat, n = compose.ravel(), np.intp(len(compose))
    for k in range(1, width):
        grid[k] = flat[grid[k - 1] * n + grid[k]]
    before = np.zeros(rows, np.uint8)
    before[1:] = _scan(grid[-1], compose)[:-1]
    return flat[before * n + grid].T.ravel()[: len(functions)]


def pretoken_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places where pre-tokens begin, in code points laid end to end; ``texts`` are the starts of texts."""
    step, restart, compose, values, begins = _machine()
    kinds = character_classes()[points]
    functions = step[kinds]
    texts = texts[texts < len(points)]
    functions[texts] = restart[kinds[texts]]
    before = np.empty(len(points), np.uint8)
    before[1:] = values[_scan(functions, compose)[:-1], BEGIN] if len(points) else 0
    before[texts] = BEGIN
    flags = begins[before, kinds]
    # The last white space before other text begins a pre-token of its own or opens the next one.
    white = (kinds == SPACE) | (kinds == WHITE)
    last = white[:-1] & ~white[1:]
    last[texts[texts > 0] - 1] = False
    flags[:-1] |= last
    # Two-letter contractions are known only at their second letter.
    ends = np.flatnonzero(((before == OPEN_RV) & (kinds == E)) | ((before == OPEN_L) & (kinds == L)))
    flags[ends] = flags[ends - 1] = False
    return np.flatnonzero(flags)
