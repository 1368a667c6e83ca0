"""Text statistics against plain counting, and rules learned from made-up and held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from liftboard.llm import quality_rules as R

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

# Made-up texts with odd white space, symbols and repeats.
TEXTS = [
    "a b c d e x a b c d e",
    "a b c d e f a b c d e f a b c d e f",
    "one two\n\none two\n \none two\r\n\tend #*$ <b>",
    "x " * 40,
    "été 🙂 naïve\x0bva\x0cva   x",
    "a b c d e a b c d e f g h i j k c d e f g",
    "1 2 3 4", "1 2 3 4 5", "", None, "  \n\t ", "\n", "word " * 3000 + "end",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({k + i for k, w in enumerate(windows) if w in twice for i in range(5)}),
    )


def test_statistics_match_plain_counts(spark):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, words int")
    got = [tuple(r)[:6] for r in R.text_statistics(docs).collect()]
    assert got == [(i, *plain(t)) for i, t in rows]


def test_whole_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    want = {r.doc_id: plain(r.text) for r in docs.collect()}
    assert {r[0]: tuple(r)[1:6] for r in R.text_statistics(docs).collect()} == want


def test_learned_list_is_short_readable_and_right(spark):
    # Made-up statistics: poor rows have many symbols, or long words in short texts.
    random = np.random.default_rng(5)
    rows = []
    for k in range(3000):
        row = dict.fromkeys(R.FEATURES, 0.0) | {"doc_id": k, "symbol_share": random.random(), "word_length": 9 * random.random(), "n_words": 99 * random.random()}
        rows.append(row | {"good": not (row["symbol_share"] > 0.75 or row["word_length"] > 6 and row["n_words"] < 33)})
    table = spark.createDataFrame(rows).cache()
    rules = R.learn_rules(table)
    assert 1 <= len(rules) <= R.MOST_RULES and all(len(r.conditions) <= R.MOST_CONDITIONS for r in rules)
    assert "symbol_share >= 0.7" in str(rules[0]) and str(rules[0]).endswith("then reject")
    assert table.agg(F.avg((R.decision(rules) == F.col("good")).cast("int"))).first()[0] > 0.95


def test_labels_of_one_kind_or_none_give_no_rules(spark):
    rows = R.text_statistics(spark.createDataFrame([(1, "some text")], "doc_id long, text string"))
    for good in (True, None):
        assert R.learn_rules(rows.withColumn("good", F.lit(good).cast("boolean"))) == []
    assert R.learn_rules(rows.withColumn("good", F.lit(False)).limit(0)) == []
    assert rows.select(R.decision([])).first()[0] is True


def test_good_documents_are_kept(spark):
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet")
    judged = R.judge_documents(spark.read.parquet(f"{FOLDER}/documents.parquet"), labels.where("doc_id % 2 = 0"))
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept, good = np.array([r["good"] for r in rows]), np.array([r.quality for r in rows]) == 1
    assert kept[good].mean() > 0.97 and kept[~good].mean() < 0.35


def test_no_python_in_the_plan(spark):
    plan = R.document_rules(spark, FOLDER)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert R.judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).collect() == []
