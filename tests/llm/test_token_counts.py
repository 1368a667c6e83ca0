"""Token counts from shared prefixes against scoring every word on its own."""

from __future__ import annotations

import math
import os

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from liftboard.llm import token_counts as T

FILE = os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY)
SCORES = T.read_scores(FILE)
TEXTS = ["the the theory of them", "été Straße 中文字 🙂", "x" * 5000, "", None, " \n\t ", "a▁b ▁"]


def best(word, scores):
    """Score and count of the best segmentation, by plain dynamic programming."""
    text = T.WORD_BEGIN + word
    table = [(0.0, 0)]
    longest = max(map(len, scores))
    for end in range(1, len(text) + 1):
        options = [
            (table[a][0] + scores[text[a:end]], table[a][1] + 1)
            for a in range(max(0, end - longest), end)
            if text[a:end] in scores
        ]
        if text[end - 1] not in scores:
            options.append((table[end - 1][0] + T.UNKNOWN, table[end - 1][1] + len(text[end - 1].encode())))
        table.append(max(options, key=lambda x: x[0]))
    return table[-1]


def test_counts_match_plain_segmentation(spark):
    rows = [*enumerate(TEXTS), (None, "the"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_tokens int")
    got = [tuple(r) for r in T.count_tokens(docs, FILE).collect()]
    words = [(i, [w.decode() for w in (t or "").encode().split()]) for i, t in rows]
    assert got == [(i, len(w), sum(best(x, SCORES)[1] for x in w)) for i, w in words]


@given(st.sets(st.text("abc", min_size=1, max_size=8), max_size=30), st.randoms())
def test_any_vocabulary_and_words(words, random):
    scores = {t: -random.random() * 9 for t in [T.WORD_BEGIN, "a", "b", "ab", "ba", "abc", "aab", T.WORD_BEGIN + "ab"]}
    counts = T.WordCounts(scores)
    counts.learn({w.encode() for w in words})
    for word in words:
        score, n = best(word, scores)
        assert math.isfinite(score) and counts[word.encode()] == n


def test_a_small_cache_changes_nothing(spark, monkeypatch):
    counts = T.WordCounts(SCORES)
    monkeypatch.setattr(T, "CACHED_WORDS", 2)
    counts.learn({b"the", b"theory"})
    counts.learn({b"them"})
    assert dict(counts) == {b"them": best("them", SCORES)[1]}


def test_more_words_at_once_than_the_cache_holds(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    runs = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: runs.append(run))
    monkeypatch.setattr(T, "CACHED_WORDS", 2)
    T.count_tokens(docs, FILE)
    texts = ["the theory of them", "of them", "the", "of other theory"]
    batches = [pa.record_batch({"doc_id": [k], "text": [t]}) for k, t in enumerate(texts)]
    got = [tuple(r.values()) for b in runs[0](iter(batches)) for r in b.to_pylist()]
    assert got == [(k, len(t.split()), sum(best(w, SCORES)[1] for w in t.split())) for k, t in enumerate(texts)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert T.count_tokens(docs, FILE).collect() == []
