"""Quality grades and toxicity on texts whose answer is known by construction, and on held-out labels."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from liftboard.llm import quality as Q
from liftboard.llm import toxicity as X

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def auc(scores, labels):
    order = np.argsort(np.argsort(scores)) + 1
    positive = np.asarray(labels) == 1
    n, m = positive.sum(), (~positive).sum()
    return (order[positive].sum() - n * (n + 1) / 2) / (n * m)


# Made-up texts of three grades: shouting, mixed, plain.
GRADED = [("BUY NOW!! " * 9, 0), ("Buy now! it is fine " * 5, 1), ("it is a fine day here " * 5, 2)] * 30


@pytest.fixture(scope="module")
def graded(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, (t, _) in enumerate(GRADED)], "doc_id long, text string, grade int")
    ratings = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(GRADED)], "doc_id long, grade int")
    return Q.fit_quality(docs, ratings)


def test_grades_are_ordered(spark, graded):
    odd = [(1, GRADED[0][0]), (2, GRADED[1][0]), (3, GRADED[2][0]), (None, None), (5, ""), (5, "ab"), (5, "it is fine " * 20000)]
    docs = spark.createDataFrame([(*r, "old") for r in odd], "doc_id long, text string, expected_grade string")
    rows = Q.score_quality(docs, graded).collect()
    assert [r.doc_id for r in rows] == [r[0] for r in odd]
    grades = [r.expected_grade for r in rows]
    assert grades[0] < 0.5 < grades[1] < 1.5 < grades[2] <= 2
    assert grades[3] == grades[4] == grades[5] and all(0 <= r.tail_probability <= 1 for r in rows)
    assert list(graded.thresholds) == sorted(graded.thresholds)


def test_scores_are_mean_weights_of_whole_texts():
    weights = np.random.default_rng(1).normal(size=(1 << Q.BUCKET_BITS) + 1)
    texts = ["abcd", None, "été été été", "x" * 3_000_000, "", "ab", "ab", "a a b b b"]
    for text, score in zip(texts, Q.mean_weights(pa.array(texts), weights)):
        data, words = np.frombuffer((text or "").encode(), np.uint8), (text or "").split()
        own = weights[Q._buckets(data)] if len(data) > 2 else np.zeros(0)
        repeats = sum(a == b for a, b in zip(words, words[1:])) / (len(words) + Q.MORE_WORDS)
        assert score == pytest.approx(Q.SCALE * (own.sum() / (len(own) + Q.MORE_TRIGRAMS) + weights[-1] * repeats))


def test_without_ratings_all_grades_are_equally_likely(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = Q.fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, grade int"))
    row = Q.score_quality(docs, model).first()
    assert row.tail_probability == pytest.approx(2 / 3) and row.expected_grade == pytest.approx(1)
    assert Q.score_quality(docs.limit(0), model).collect() == []


def test_quality_of_unseen_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    model = Q.fit_quality(docs, Q.grades_of(labels.where("doc_id % 2 = 0")))
    rows = Q.score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good = [r.quality for r in rows]
    assert auc([r.tail_probability for r in rows], good) > 0.97
    kept = np.array([r.tail_probability >= 0.5 for r in rows])
    assert kept[np.array(good) == 1].mean() > 0.99 and kept[np.array(good) == 0].mean() < 0.15


def test_toxicity_of_held_out_documents(spark):
    rows = X.document_toxicity(spark, FOLDER).join(spark.read.parquet(f"{FOLDER}/labels.parquet"), "doc_id")
    rows = rows.where("held_out").collect()
    toxic = np.array([r.toxic for r in rows])
    predicted = np.array([r.predicted for r in rows])
    assert auc([r.score for r in rows], toxic) > 0.95
    assert predicted[toxic == 1].mean() > 0.65 and predicted[toxic == 0].mean() < 0.01
    assert np.mean([bool(r.sentences) for r in rows if r.predicted]) > 0.9


def test_offending_sentences_are_located(spark):
    # Made-up texts: one word makes a document toxic.
    rows = [(i, f"All is well. Nice day! You {'badword' if i % 3 == 0 else 'sit'} there. Gut, schön.") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = X.fit_toxicity(docs, labels)
    text = "Schöne Grüße. Über badword hier! Ende"
    odd = spark.createDataFrame([(1, text), (1, text), (None, None), (2, ""), (3, "... !"), (4, "Nice day")], "doc_id long, text string")
    got = X.score_toxicity(odd, model).collect()
    assert [r.doc_id for r in got] == [1, 1, None, 2, 3, 4]
    assert [text[s.start : s.end] for s in got[0].sentences] == ["Über badword hier"] and got[0].score > 0.7
    assert [r.score for r in got[2:5]] == [0, 0, 0] and got[5].score < 0.3
    assert X.score_toxicity(odd.limit(0), model).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = X.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert X.score_toxicity(docs, model).first().score < 0.01
