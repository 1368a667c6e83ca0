"""Distances and telling terms of sources against plain counting."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from liftboard.llm.source_divergence import source_divergence


def plain(rows, least, top):
    """The report of ``rows`` (lang, source, text), in no order."""
    counts, documents = {}, {}
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    out = []
    for lang, sources in counts.items():
        kept = [w for w, n in documents[lang].items() if n >= least]
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for w in kept}
        q = share(sum(sources.values(), Counter()))
        p = {s: share(c) for s, c in sources.items()}
        for s, c in sources.items():
            pairs = [(sum(abs(p[s][w] - p[t][w]) for w in kept), t) for t in sources if t != s]
            terms = [(p[s][w] - q[w], w) for w in kept if c[w] and p[s][w] > q[w]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[:last], 1)]
    return out


def made_up(seed, n=400):
    """Short texts of a few hundred terms, with sources that prefer some of them, and odd rows."""
    rng, rows = random.Random(seed), []
    terms = ["".join(rng.choices("abcdEéßж", k=rng.randint(1, 4))) for _ in range(300)]
    for _ in range(n):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", None])
        own = terms[len(source or "") * 30 + int((source or "s0")[1]) * 40 :][:90]
        text = rng.choice([" ", "-", "3 "]).join(rng.choices(own, k=rng.randint(0, 30)))
        rows.append((rng.choice(["x", "x", "y", None]), source, text))
    return rows + [("z", "only", "once"), ("z", "none", None), ("", "s1", ""), ("w", "w", "@[`{")]


@pytest.mark.parametrize("seed, least, top, bits", [(1, 5, 6, 64), (2, 3, 50, 5), (3, 12, 9, 2)])
def test_same_report_as_plain_counting(spark, seed, least, top, bits):
    rows = made_up(seed)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, digest int")
    got = [tuple(r) for r in source_divergence(docs.repartition(3), least, top, bits).collect()]
    assert sorted(got) == sorted(plain(rows, least, top))


def test_same_report_on_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    assert sorted(map(tuple, source_divergence(docs).collect())) == sorted(plain(rows, 30, 50))
    assert source_divergence(docs.limit(0)).count() == 0
