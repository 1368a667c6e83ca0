"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say that a document is toxic, not where. Each sentence gets a probability
from the words in it, and the document's is the noisy-or of its sentences: one
offending sentence suffices. Fitting the noisy-or to document labels therefore
teaches the sentence scores, which then point at the offending sentences.

A word counts as itself and as its beginnings, so that endings do not hide a
stem, and it can only add to a sentence's score: polite words excuse nothing.
The model is fitted on a bounded sample of labelled texts; every text is
scored whole, where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.words import ALPHANUMERIC, LOWER, running_hash, span_hash, text_slices, word_spans
from liftboard.session import table_path

SAMPLE_ROWS = 5000
# Only texts of up to this many characters are fitted on, which bounds the sample in bytes too.
SAMPLE_CHARACTERS = 20_000
# Bytes of the beginnings of words; the last stands for whole words.
BEGINNINGS = (4, 5, 7, 1 << 40)
LEAST_TEXTS = 5
STEPS = 120
LEARNING_RATE = 0.1
# A word gets a weight only if it explains more than this many toxic texts.
PENALTY = 2.0
OFFENDING = 0.5

SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[[ord(x) for x in ".!?\n"]] = True

SENTENCES = "array<struct<start: int, end: int, score: double>>"
_SENTENCE_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word hashes, which ascend, and the score of a sentence without any of them."""

    words: np.ndarray
    weights: np.ndarray
    base: float


def _sentences(data: np.ndarray, offsets: np.ndarray):
    """Word features, one row per word, and for each sentence its first word, text, and first and last byte."""
    starts, ends, before = word_spans(data, offsets, ALPHANUMERIC)
    if not len(starts):
        return np.zeros((0, len(BEGINNINGS)), np.uint32), *(np.zeros(0, np.int64),) * 4
    sums = running_hash(data)
    words = np.stack([span_hash(sums, starts, np.minimum(ends, starts + k)) for k in BEGINNINGS], axis=1)
    words = (words >> np.uint64(32)).astype(np.uint32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    breaks = np.cumsum(SENTENCE_END[data])[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return words, first, text[first], starts[first], ends[np.append(first[1:], len(starts)) - 1]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, sizes = [], []
        for _, data, offsets in text_slices(batch.column("text"), 0):
            own, first, *_ = _sentences(LOWER[data], offsets)
            words.append(own.view(np.int32).ravel())
            sizes.append(np.diff(np.append(first, len(own))).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(words, pa.list_(pa.int32())), pa.array(sizes, pa.list_(pa.int32()))],
            names=["toxic", "words", "sizes"],
        )


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` of ``labels`` (doc_id, toxic 0 or 1).

    The sample follows a hash of the ids, so it is the same on every run. Rows
    with a null id or label are not used. Without labelled texts no word has a
    weight and every text scores close to 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    texts = documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS).join(sample, "doc_id")
    rows = texts.select("toxic", "text").mapInArrow(_bags, "toxic int, words array<int>, sizes array<int>").toArrow()
    words, sizes = rows["words"].combine_chunks(), rows["sizes"].combine_chunks()
    n_sentences = np.asarray(sizes.value_lengths().cast(pa.int64()))
    return _fit(
        np.asarray(rows["toxic"]),
        np.repeat(np.arange(len(rows)), n_sentences),
        np.asarray(sizes.flatten()),
        np.asarray(words.flatten()).view(np.uint32),
    )


def _fit(toxic: np.ndarray, text: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> ToxicityModel:
    """Maximum likelihood of the noisy-or by Adam steps over the whole sample."""
    keys, word = np.unique(words, return_inverse=True)
    sentence = np.repeat(np.arange(len(sizes)), sizes * len(BEGINNINGS))
    pairs = np.unique(word.astype(np.int64) * max(1, len(toxic)) + text[sentence])
    known = np.bincount(pairs // max(1, len(toxic)), minlength=len(keys)) >= LEAST_TEXTS
    number = np.cumsum(known) - 1
    use = known[word]
    word, sentence, keys = number[word[use]], sentence[use], keys[known]
    x = np.append(np.zeros(len(keys)), -7.0)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1 if len(sizes) else 1):
        score = x[-1] + np.bincount(sentence, x[word], len(sizes))
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean = np.exp(np.bincount(text, np.log1p(-chance), len(toxic)))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-12), -1.0)
        push = chance * pull[text]
        gradient = np.append(np.bincount(word, push[sentence], len(keys)), push.sum()) / len(toxic)
        gradient[:-1] -= PENALTY / len(toxic)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        x = x + LEARNING_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        np.maximum(x[:-1], 0, out=x[:-1])
    used = x[:-1] > 0
    return ToxicityModel(keys[used], x[:-1][used], float(x[-1]))


def _score(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Probability of each text, and its offending sentences with character offsets."""
    scores, found = np.zeros(len(column)), [[] for _ in range(len(column))]
    for row, data, offsets in text_slices(column):
        words, first, text, start, end = _sentences(LOWER[data], offsets)
        if not len(first):
            continue
        weight = np.zeros(len(words))
        if len(model.words):
            for k in range(words.shape[1]):
                at = np.minimum(np.searchsorted(model.words, words[:, k]), len(model.words) - 1)
                weight += np.where(model.words[at] == words[:, k], model.weights[at], 0)
        score = model.base + np.add.reduceat(weight, first)
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        n = len(offsets) - 1
        scores[row : row + n] = -np.expm1(np.bincount(text, np.log1p(-chance), n))
        offending = np.flatnonzero(chance >= OFFENDING)
        if len(offending):
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for k in offending:
                begin = characters[offsets[text[k]]]
                found[row + text[k]].append(
                    {"start": characters[start[k]] - begin, "end": characters[end[k]] - begin, "score": chance[k]}
                )
    return scores, found


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score from 0 to 1, and the offending sentences of each text.

    A sentence is given from its first word to its last, in characters, its end
    exclusive. There is one row per input row; texts without words score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, sentences = _score(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(sentences, _SENTENCE_TYPE)],
                names=["doc_id", "score", "sentences"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, sentences {SENTENCES}")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; held_out marks the other third."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out)
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "sentences",
    )
