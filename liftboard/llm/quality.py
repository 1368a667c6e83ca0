"""Graded text quality: a cumulative-link regression on hashed character trigrams.

All grades share one set of weights. A text's score is the mean weight of its
byte trigrams, plus a weight for words that repeat the word before. Ordered
thresholds turn the score s into tail probabilities
P(grade >= k) = 1 / (1 + exp(t_k - s)), from which the expected grade follows.
Ratings are used as the ordered scale they are, without pretending that steps
are equal.

The model is fitted on a bounded sample of rated texts; every text is scored
whole, where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.words import NOT_SPACE, running_hash, span_hash, text_slices, word_spans
from liftboard.session import table_path

BUCKET_BITS = 16
SAMPLE_ROWS = 6000
# Only texts of up to this many characters are fitted on, which bounds the sample in bytes too.
SAMPLE_CHARACTERS = 20_000
SCALE = 30.0
# Short texts are scored as if they had this many more trigrams and words, without any weight.
MORE_TRIGRAMS = 64
MORE_WORDS = 8
STEPS = 150
LEARNING_RATE = 0.1
PENALTY = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Weights by trigram bucket, then that of repeated words, and the thresholds of grades 1, 2 and so on, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for each score and each k from 1 on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram beginning at each byte but the last two."""
    data = data.astype(np.uint32)
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the share of words that repeat the word before."""
    starts, ends, before = word_spans(data, offsets, NOT_SPACE)
    words = span_hash(running_hash(data), starts, ends)
    same = np.append(False, words[1:] == words[:-1])[: len(words)]
    first = before[:-1][np.diff(before) > 0]
    same[first] = False
    return np.diff(np.append(0, np.cumsum(same))[before]) / (np.diff(before) + MORE_WORDS)


def mean_weights(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Score of each text; texts without words and trigrams score 0."""
    out = np.zeros(len(column))
    for row, data, offsets in text_slices(column):
        sums = np.concatenate([[0.0], np.cumsum(weights[_buckets(data)])]) if len(data) > 2 else np.zeros(1)
        n = np.maximum(np.diff(offsets) - 2, 0)
        start = np.minimum(offsets[:-1], len(sums) - 1)
        trigrams = (sums[np.minimum(start + n, len(sums) - 1)] - sums[start]) / (n + MORE_TRIGRAMS)
        out[row : row + len(n)] = SCALE * (trigrams + weights[-1] * _repeats(data, offsets))
    return out


def _sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for _, data, offsets in text_slices(batch.column("text"), 0):
            own, n = np.unique(_buckets(data), return_counts=True) if len(data) > 2 else (np.zeros(0, int),) * 2
            buckets.append(np.append(own, 1 << BUCKET_BITS).astype(np.int32))
            shares.append((SCALE * np.append(n / (n.sum() + MORE_TRIGRAMS), _repeats(data, offsets))).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            names=["grade", "buckets", "shares"],
        )


def fit_quality(documents: DataFrame, ratings: DataFrame, grades: int = 3, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` of ``ratings`` (doc_id, grade from 0 to grades - 1).

    The sample follows a hash of the ids, so it is the same on every run. Rows
    with a null id or grade are not used. Without any rated text the model knows
    no weights and takes all grades for equally likely.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
    sample = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows))
    texts = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS).join(sample, "doc_id")
    rows = texts.select("grade", "text").mapInArrow(_sparse_rows, "grade int, buckets array<int>, shares array<float>").toArrow()
    lists = rows["buckets"].combine_chunks()
    limits = np.asarray(lists.offsets) if len(lists) else np.zeros(1, int)
    return _fit(
        np.asarray(rows["grade"]), limits, np.asarray(lists.flatten()), np.asarray(rows["shares"].combine_chunks().flatten()), grades
    )


def _fit(grade: np.ndarray, limits: np.ndarray, buckets: np.ndarray, shares: np.ndarray, grades: int) -> QualityModel:
    """Maximum likelihood by Adam steps over the whole sample."""
    tail = np.array([(grade >= k).sum() + grades - k for k in range(1, grades)]) / (len(grade) + grades)
    start = -np.log(tail / (1 - tail))
    size = (1 << BUCKET_BITS) + 1
    # Thresholds stay in order because the steps between them are exponentials.
    x = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    row = np.repeat(np.arange(len(grade)), np.diff(limits))
    at = np.arange(len(grade))
    for step in range(1, STEPS + 1 if len(grade) else 1):
        gaps = np.exp(x[size + 1 :])
        thresholds = x[size] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, x[buckets] * shares, len(grade))
        tails = np.ones((len(grade), grades + 1))
        tails[:, 1:-1] = QualityModel(x, thresholds).tails(score)
        tails[:, -1] = 0
        upper, lower = tails[at, grade], tails[at, grade + 1]
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.zeros((len(grade), grades + 1))
        slope[at, grade] -= upper * (1 - upper) / chance
        slope[at, grade + 1] += lower * (1 - lower) / chance
        by_threshold = slope[:, 1:-1].mean(axis=0)
        gradient = np.concatenate(
            [
                np.bincount(buckets, (1 - upper - lower)[row] * shares, size) / len(grade) - PENALTY * x[:size],
                [by_threshold.sum()],
                np.cumsum(by_threshold[:0:-1])[::-1] * gaps,
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x = x + LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    thresholds = x[size] + np.concatenate([[0], np.cumsum(np.exp(x[size + 1 :]))])
    return QualityModel(x[:size].astype(np.float32), thresholds)


def score_quality(documents: DataFrame, model: QualityModel, least: int = 1) -> DataFrame:
    """``documents`` with expected_grade and tail_probability, that of grade ``least`` or better.

    Columns that already have these names are replaced. Null and empty texts get
    what the thresholds alone say.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails(mean_weights(batch.column("text"), shared.value.weights))
            columns = [*batch.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, least - 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "expected_grade", "tail_probability"])

    rows = documents.drop("expected_grade", "tail_probability")
    schema = rows.schema
    return rows.mapInArrow(run, type(schema)([*schema.fields]).add("expected_grade", "double").add("tail_probability", "double"))


def grades_of(labels: DataFrame) -> DataFrame:
    """Ratings from labels (doc_id, quality, toxic): 0 for poor texts, 1 for toxic ones, else 2."""
    poor, toxic = F.col("quality") == 0, F.col("toxic") == 1
    return labels.select("doc_id", F.when(poor, 0).when(toxic, 1).when(~poor, 2).alias("grade"))


def with_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` scored by a model fitted on their own labelled rows."""
    return score_quality(documents, fit_quality(documents, grades_of(labels)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely than not above the lowest grade."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    scored = with_quality(documents, spark.read.parquet(table_path(folder, "labels")))
    return scored.select("doc_id", "expected_grade", "tail_probability", (F.col("tail_probability") >= 0.5).alias("kept"))
