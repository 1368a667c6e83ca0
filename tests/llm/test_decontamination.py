"""Passages found by the positional index, against a plain search over the words."""

from __future__ import annotations

import hashlib
import re

import pytest

from liftboard.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "one two three four five six seven eight nine ten eleven twelve"

# Made-up rows: exact copies, partial copies, repeats, odd texts and ids.
DOCUMENTS = [
    (1, "intro " + ITEM + " outro"),
    (2, ITEM.upper().replace(" ", " -- ")),
    (3, "one two three four five six seven eight nine"),
    (4, None),
    (5, ""),
    (6, "short item here and short ITEM again"),
    (7, " ".join([ITEM] * 3) + " x" * 50),
    (7, "a second row with the id of another"),
    (None, "no id but a short item"),
    (8, "zwölf große Wörter " * 4),
    (9, "one two three four five x six seven eight nine ten"),
]
ITEMS = [(10, ITEM), (2, "Short item"), (2, ITEM), (None, "second row"), (11, None), (12, "..."), (13, "große Wörter")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(documents, items, size=10):
    rows = []
    for doc_id, text in documents:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            own = WORD.findall(lower(passage))
            for k in range(max(min(1, len(own)), len(own) - size + 1)):
                window = own[k : k + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        ids = sorted(str(x) for x in found if x is not None)
        rows.append((doc_id, len(words), len(hit), ids))
    return sorted(rows, key=str)


def scanned(spark, documents, items, **options):
    docs = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, segment int")
    rows = D.scan_for_items(docs, spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted([(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows.collect()], key=str)


def test_matches_plain_search(spark):
    assert scanned(spark, DOCUMENTS, ITEMS) == plain(DOCUMENTS, ITEMS)


@pytest.mark.parametrize("item_id", [7, None])
def test_items_of_one_id_reach_as_far_as_the_longest(spark, item_id):
    words = "one two three four five six seven eight nine ten"
    items = [(item_id, words), (item_id, "one two"), (item_id, "three")]
    assert scanned(spark, [(1, words)], items) == plain([(1, words)], items)
    assert plain([(1, words)], items)[0][2] == 10


def test_shorter_windows_and_small_segments(spark, monkeypatch):
    assert scanned(spark, DOCUMENTS, ITEMS, size=3) == plain(DOCUMENTS, ITEMS, 3)


def test_slop_accepts_nearby_words(spark):
    exact = {r[0]: r[2] for r in scanned(spark, [DOCUMENTS[-1]], [(10, ITEM)], size=10)}
    near = {r[0]: r[2] for r in scanned(spark, [DOCUMENTS[-1]], [(10, ITEM)], size=10, slop=1)}
    assert exact == {9: 0} and near == {9: 10}


@pytest.mark.parametrize("documents, items", [([], ITEMS), (DOCUMENTS, []), ([(1, None)], ITEMS)])
def test_empty_tables(spark, documents, items):
    assert scanned(spark, documents, items) == plain(documents, items)


def test_query_digest(spark, tmp_path):
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(r.doc_id, r.n_words): r for r in D.benchmark_contamination(spark, str(tmp_path)).collect()}
    for doc_id, n_words, n_hit, ids in plain(DOCUMENTS, ITEMS):
        row = got[doc_id, n_words]
        assert row.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert (row.n_hit, row.n_items, row.contaminated) == (n_hit, len(ids), n_hit > 0)
