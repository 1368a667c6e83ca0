"""The stages' decisions on made-up documents, and a run over small tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as P
from liftboard.llm.bpe import VOCABULARY, decode

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
# The last columns have names that the stages use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, hit string, tail_probability string, _text_key string, _id string"


def words(seed, n=60):
    return " ".join("".join(random.Random(seed * 1000 + k).choices("abcdefgh", k=6)) for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean, poor, near copies, one with a test item, one with a false credential."""
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = {k: words(k) for k in range(1, 40)}
    special = {100: clean[1] + " end", 101: words(50) + " " + words(99, 12), 102: words(51) + " password = abcdefabcdef12", 103: None}
    poor = {k: "BUY NOW!!! " * 30 + words(k, 5).upper() for k in range(200, 230)}
    rows = [(k, t, "en", None, len(t or ""), "a", "b", "c", "d") for k, t in {**clean, **special, **poor}.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 200), 0) for k in [*clean, *poor]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words(99, 12))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_take_effect_and_keep_clean_documents(spark, folder, tmp_path):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {*range(1, 40), 100, 101, 102, 103}
    # The missing text, 103, looks no better than the average of these labels.
    gone = [{103}, {100}, {101}, set()]
    for number, ((_, stage), lost) in enumerate(zip(P.STAGES, gone)):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs, left = spark.read.parquet(f"{tmp_path}/{number}"), left - lost
        assert {r.doc_id for r in docs.collect()} == left
        assert {tuple(r)[5:] for r in docs.collect()} == {("a", "b", "c", "d")}
    assert docs.where("doc_id = 102").first().text == words(51) + " " + "*" * 25
    tokens = P.tokenize(spark, docs, folder)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    back = {r.doc_id: bytes(r.decoded).decode() for r in decode(tokens, vocabulary).collect()}
    assert back == {r.doc_id: r.text or "" for r in docs.collect()}


def test_run_over_small_tables(spark):
    rows = P.run(spark, FOLDER)
    assert rows.columns == ["doc_id", "ids", "offsets"] and 50 < rows.count() < 200
