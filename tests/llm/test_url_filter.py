"""Address rules, splitting of names and the learned score."""

from __future__ import annotations

import itertools
import math
from urllib.parse import urlsplit

from liftboard.llm import url_filter as U

COUNTS = {"cheap": 50, "watches": 20, "watch": 40, "es": 5, "a": 90, "pet": 30, "heap": 3, "c": 1}


def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, host int")


def counts(spark, words=COUNTS):
    return spark.createDataFrame(list(words.items()), "word string, n long")


def test_splits_are_the_best_of_all(spark):
    total = math.log(sum(COUNTS.values()))
    scores = {w: math.log(n) - total for w, n in COUNTS.items()}
    names = ["cheapwatches", "petapet", "zzcheap", "x", "watchescheap", "a" * 300]
    got = {r.name: r.words for r in U.split_names(spark.createDataFrame([(n,) for n in [*names, "x", None, ""]], "name string"), counts(spark)).collect()}
    assert sorted(got) == sorted(names)
    worth = lambda words: sum(scores.get(w, -total - U.UNKNOWN * len(w)) for w in words)
    for name in names[:5]:
        cuts = (c for n in range(len(name)) for c in itertools.combinations(range(1, len(name)), n))
        best = max(worth([name[a:b] for a, b in zip((0, *c), (*c, len(name)))]) for c in cuts)
        assert "".join(got[name]) == name and math.isclose(worth(got[name]), best)
    assert got["cheapwatches"] == ["cheap", "watches"]


def test_long_words_are_found(spark):
    long = "donaudampfschifffahrtsgesellschaft"
    names = spark.createDataFrame([(f"cheap{long}watch",), ("x" * 63,)], "name string")
    got = {r.name[0]: r.words for r in U.split_names(names, counts(spark, COUNTS | {long: 3, "x" * 63: 2})).collect()}
    assert got == {"c": ["cheap", long, "watch"], "x": ["x" * 63]}


def test_rules_and_parts_of_addresses(spark):
    urls = {
        "https://example.com/en/1?x=/y#z": ("example.com/en/", "block"),
        "HTTPS://WWW.Example.COM/en/1": ("www.example.com/en/", "allow"),
        "http://blog.example.com/en/": ("example.com/en/", "block"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://a.net/fr/x": ("net/fr/", "block"),
        "http://a.net/fr": None,
        "http://a.net?q=/es/": None,
        "ftp://com": None,
        "no address": None, "": None, None: None, "x\n://h\n/p": None,
    }
    rows = U.judge_addresses(table(spark, enumerate(urls)), counts(spark)).collect()
    assert len(rows) == len(urls)
    for row, (url, want) in zip(sorted(rows, key=lambda r: r.page_id), urls.items()):
        assert row.verdict in ("allow", "block") and (row.rule, row.verdict if row.rule else None) == (want or (None, None))
        if url and "://" in url and "\n" not in url:
            assert (row.host, row.path) == (urlsplit(url).netloc.lower(), urlsplit(url).path)
    assert (rows[-1].host is not None) and {r.host for r in rows if r.page_id in (8, 9, 10)} == {""}


def test_learned_verdicts_follow_the_words(spark):
    # Made-up addresses: names with "cheap" are blocked by a rule, those with "pet" allowed.
    known = [f"http://cheapwatch{'es' * (k % 2)}.net/es/{k}" for k in range(9)] + [f"http://petapet.com/a/{k}" for k in range(9)]
    rows = [*enumerate([*known, "http://cheapcheap.org/x", "http://pet.org/a/7", "http://pet.org/a/7"])]
    got = {r.page_id: r for r in U.judge_addresses(table(spark, rows), counts(spark)).collect()}
    assert len(got) == len(rows)
    assert [got[k].verdict for k in (18, 19, 20)] == ["block", "allow", "allow"] and got[18].rule is None
    assert got[0].odds is None and got[18].odds > 0 > got[19].odds


def test_word_counts_leave_out_tags(spark):
    pages = spark.createDataFrame([("<b class='x'>Cheap</b> cheap, été 12",), (None,)], "html string")
    assert {r.word: r.n for r in U.word_counts(pages, "html").collect()} == {"cheap": 2, "été": 1}


def test_empty_tables(spark):
    none = counts(spark).limit(0)
    assert U.judge_addresses(table(spark, []), none).collect() == []
    assert U.judge_addresses(table(spark, [(1, "http://a.org/b")]), none).first().verdict in ("allow", "block")
