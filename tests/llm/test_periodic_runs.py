"""Runs of repeated words against a search of all periods at all places."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from liftboard.llm import periodic_runs as P


def plain(text):
    """All (start, length, period) and the text without what follows the first period of a run."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            stop = i
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop > i and stop + q - i >= max(12, 2 * q):
                runs.setdefault((i, stop + q - i), q)
            i = stop + 1
    runs = sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed, n=120):
    """Texts of few different words, with stretches repeated whole and in part, some within others."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        words = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            piece = words[rng.randint(0, len(words)) :][: rng.randint(1, 50)] or ["é"]
            part = (piece * rng.randint(2, 9))[: rng.randint(1, 400)]
            at = rng.randint(0, len(words))
            words[at:at] = part
        rows.append((k, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows + [(None, None), (None, ""), (3, " \n"), (3, rows[3][1]), (n, "x " * 3000), (n + 1, "a b " * 11), (n + 2, "A a " * 7)]


@pytest.mark.parametrize("seed, pairs, slice_words", [(1, 1 << 20, 1 << 18), (2, 40, 500), (3, 1, 1)])
def test_same_runs_as_searching_everywhere(spark, seed, pairs, slice_words):
    # Small tiles cut runs into many fragments.
    rows = made_up(seed, 120 if pairs > 1 else 15)
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, key int, runs string")
    got = [(r.doc_id, [(x.start, x.length, x.period) for x in r.runs], r.text) for r in P.collapse_runs(docs, tile_pairs=pairs, slice_words=slice_words).collect()]
    want = [(i, *plain(t)) for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(r[1]) for r in want) > 20


def test_report_names_the_longest_run(spark):
    rows = [(1, "a b c " * 5 + "x " * 13), (2, "a b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in P.run_report(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 0, 15, 3, 5000, sha("0,15,3\n15,13,1\n"), sha("a b c x"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, sha(""), sha("a b"))
    assert tuple(got[None]) == (None, 0, None, None, None, None, sha(""), sha(""))
    assert P.run_report(docs.limit(0)).count() == 0
