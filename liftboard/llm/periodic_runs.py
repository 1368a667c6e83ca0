"""Stretches of words that repeat themselves, such as a paragraph pasted ten times.

A run with period q is a stretch of words in which each word equals the one q
places on, at least twice as long as q, that can't be made longer on either side.

Periods are searched octave by octave: q from P to 2P - 1. For an octave, tiles are
laid over the words of a text, each a series of boundaries P/2 apart. Every run of
the octave has a boundary behind which P/2 words or more equal those q places on.
These common prefixes of the text behind a boundary and the text behind each place
an octave away (a Z-function of the tile) come from hashes of word spans. Each tile
gives fragments, which reach at most P/2 words over its limits. Fragments are then
shuffled by text and period, and those that touch are stitched together.

Only fragments move, and the texts that have any. Tiles of a text are solved in the
task that reads it: even millions of words take no more than seconds. Words are
parted by ASCII white space and told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftboard.llm.words import NOT_SPACE, running_sums, span_hash, word_hashes
from liftboard.session import run_dir

LEAST_WORDS = 12
# Pairs of places that a tile compares at once.
TILE_PAIRS = 1 << 20
# Words of whole texts that are searched together.
SLICE_WORDS = 1 << 18

# All periods below FIRST_OCTAVE are searched together. Their runs of LEAST_WORDS words
# match in at least six places in a row, so boundaries three apart find them.
FIRST_OCTAVE = 8

_FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
_RUNS = "array<struct<start: long, period: long, length: long>>"


def _octaves(longest: int) -> Iterator[tuple[int, int, int]]:
    """First period, last period + 1 and distance of boundaries of all octaves of a text with ``longest`` words."""
    yield 1, FIRST_OCTAVE, 3
    period = FIRST_OCTAVE
    while 2 * period <= longest:
        yield period, 2 * period, period // 2
        period *= 2


def _common(sums: np.ndarray, at: np.ndarray, other: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words behind ``at`` (before it, if ``back``) equal those at ``other``, up to ``most``."""
    low, high = np.zeros(len(at), np.int64), np.maximum(most, 0)
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        begins = [x - middle if back else x for x in (at, other)]
        begins = [np.where(open_, x, 0) for x in begins]
        middle = np.where(open_, middle, 0)
        same = span_hash(sums, begins[0], begins[0] + middle) == span_hash(sums, begins[1], begins[1] + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    return low


def _tile(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int):
    """Fragments of one tile: period, first and last + 1 matching place, and whether they may go on in another tile.

    ``at`` are its boundaries, ``step`` apart, and ``begin`` and ``end`` the limits of their texts.
    """
    other = at[:, None] + periods
    fits = other + step <= end[:, None]
    other = np.where(fits, other, 0)
    same = fits & (span_hash(sums, at, at + step)[:, None] == span_hash(sums, other, other + step))
    column, row = np.nonzero(same.T)
    # Boundaries in a row with the same period belong together.
    fresh = np.ones(len(row), bool)
    fresh[1:] = (column[1:] != column[:-1]) | (at[row[1:]] != at[row[:-1]] + step)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(row))[: len(first)] - 1
    period, low, high = periods[column[first]], at[row[first]], at[row[last]] + step
    before = _common(sums, low, low + period, np.minimum(step, low - begin[row[first]]), back=True)
    after = _common(sums, high, high + period, np.minimum(step, end[row[last]] - period - high))
    return period, low - before, high + after, (before == step) | (after == step)


def fragments(words: np.ndarray, limits: np.ndarray, tile_pairs: int = TILE_PAIRS) -> tuple[np.ndarray, ...]:
    """Fragments of runs in texts that follow each other in ``words``: text, period, first and last + 1 matching place.

    A fragment that ends in its tile is kept only if it makes a whole run.
    """
    sums, sizes = running_sums(words), np.diff(limits)
    found = [(np.zeros(0, np.int64),) * 3]
    for low, high, step in _octaves(int(sizes.max(initial=0))):
        periods = np.arange(low, high)
        at = np.arange(0, len(words), step)
        text = np.searchsorted(limits, at, "right") - 1
        long_enough = (sizes[text] >= max(LEAST_WORDS, 2 * low)) & (at + step <= limits[text + 1])
        at, text = at[long_enough], text[long_enough]
        rows = max(1, tile_pairs // len(periods))
        for cut in range(0, len(at), rows):
            own = text[cut : cut + rows]
            period, start, stop, cut_off = _tile(sums, limits[own], limits[own + 1], at[cut : cut + rows], periods, step)
            keep = cut_off | (stop - start + period >= np.maximum(LEAST_WORDS, 2 * period))
            found.append((period[keep], start[keep], stop[keep]))
    period, start, stop = map(np.concatenate, zip(*found))
    text = np.searchsorted(limits, start, "right") - 1
    order = np.argsort(text, kind="stable")
    text = text[order]
    return text, period[order], start[order] - limits[text], stop[order] - limits[text]


def _search(with_fragments: bool, tile_pairs: int, slice_words: int):
    """Rows whose texts have fragments, with these and a key for each row, or the other rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            words, limits = word_hashes(batch.column("text"), NOT_SPACE, lower=False)
            row = 0
            while row < len(batch):
                stop = max(row + 1, int(np.searchsorted(limits, limits[row] + slice_words, "right")) - 1)
                own = limits[row : stop + 1] - limits[row]
                text, *found = fragments(words[limits[row] : limits[stop]], own, tile_pairs)
                part = batch.slice(row, stop - row)
                row = stop
                has = np.bincount(text, minlength=len(part)) > 0
                if not with_fragments:
                    yield part.filter(pa.array(~has))
                    continue
                counts = np.append(0, np.cumsum(np.bincount(text, minlength=len(part))[has])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays(list(map(pa.array, found)), fields=list(_FRAGMENT)))
                part = part.filter(pa.array(has))
                keys = pa.array(np.arange(len(part)) + key, pa.int64())
                key += len(part)
                yield pa.RecordBatch.from_arrays([*part.columns, keys, lists], names=["doc_id", "text", "key", "fragments"])

    return run


def stitch(pieces: DataFrame) -> DataFrame:
    """Runs (key, start, length, period) made of the ``pieces`` (key, period, start, stop) that touch each other."""
    by_start = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.coalesce(F.col("start") <= reached, F.lit(False)), 0).otherwise(1)
    joined = pieces.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start))
    whole = joined.groupBy("key", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") + F.col("period")).alias("stop"))
    long_enough = F.col("stop") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), 2 * F.col("period"))
    # A stretch also has the multiples of its smallest period.
    smallest = whole.where(long_enough).groupBy("key", "start", "stop").agg(F.min("period").alias("period"))
    return smallest.select("key", "start", (F.col("stop") - F.col("start")).alias("length"), "period")


def find_runs(documents: DataFrame, tile_pairs: int = TILE_PAIRS, slice_words: int = SLICE_WORDS) -> DataFrame:
    """All runs of every row of ``documents`` (doc_id, text): doc_id, text and ``runs``, by start and then period.

    A run has a start (a word number from 0), a length in words and a smallest
    period. Rows keep their ids and texts, whether null or repeated; texts that are
    null or have fewer than LEAST_WORDS words have no runs. The sizes of tiles and of
    slices of texts searched together don't change the result.
    """
    spark, rows = documents.sparkSession, documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    path = os.path.join(run_dir(spark, "periodic_runs"), "fragments")
    pieces = "array<struct<period: long, start: long, stop: long>>"
    some = rows.mapInArrow(_search(True, tile_pairs, slice_words), f"doc_id long, text string, key long, fragments {pieces}")
    some.write.option("compression", "zstd").parquet(path)
    some = spark.read.parquet(path)
    runs = stitch(some.select("key", F.inline("fragments"))).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )
    with_runs = some.join(runs, "key", "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
    others = rows.mapInArrow(_search(False, tile_pairs, slice_words), "doc_id long, text string")
    return with_runs.unionAll(others.withColumn("runs", F.array().cast(_RUNS)))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            # Splits at ASCII white space only, as the search does.
            words = (text.as_py() or "").encode().split()
            if len(runs):
                start, period, length = (runs.values.field(k).to_numpy() for k in range(3))
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())], names=["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame, **sizes: int) -> DataFrame:
    """``documents`` with only the first period of each run: doc_id, the runs found, and the words that stay, joined by spaces."""
    return find_runs(documents, **sizes).mapInArrow(_collapse, f"doc_id long, runs {_RUNS}, text string")


def run_report(documents: DataFrame) -> DataFrame:
    """The number of runs, the longest one, and digests of all runs and of the collapsed text, for every document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapse_runs(documents).withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
