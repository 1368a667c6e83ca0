"""Benchmark passages inside training documents, by a stored positional index.

``build_index`` writes the postings of every word of every document: for a
segment (a run of whole documents of about two million words) and a word, the
positions of the word in the segment. ``find_passages`` cuts the test items
into windows and, segment by segment, starts from the postings of a window's
rarest word, shifts them to where the window would begin, and intersects them
with the shifted postings of its other words, the rarest first. What is left
are exact occurrences; with ``slop`` above 0, places where every word of the
window stands within ``slop`` words of its due place.

Words are runs of digits, letters a-z (after lower-casing A-Z) and non-ASCII
characters. They are kept as 64-bit hashes. Segments and windows meet in joins,
so neither the index nor the items have to fit in one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftboard.llm.words import ALPHANUMERIC, word_hashes
from liftboard.session import run_dir, table_path

SEGMENT_WORDS = 1 << 21
WINDOW_WORDS = 10

# Rows with a word are postings; rows without one describe a document.
INDEX = (
    "segment long, word long, n int, positions array<int>, "
    "doc long, doc_id long, text_key long, first int, n_words int"
)
WINDOWS = "item_id string, item_from int, words array<long>"
PASSAGES = "doc long, item_id string, doc_from int, doc_to int, item_from int"


def _segments(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of documents with about SEGMENT_WORDS words; ``counts`` are words before each document."""
    row, last = 0, len(counts) - 1
    while row < last:
        stop = int(np.searchsorted(counts, counts[row] + SEGMENT_WORDS, "right")) - 1
        yield row, (row := min(last, max(row + 1, stop)))


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 16
    for batch in batches:
        words, counts = word_hashes(batch.column("text"), ALPHANUMERIC)
        words = words.view(np.int64)
        for row, stop in _segments(counts):
            own = words[counts[row] : counts[stop]]
            order = np.argsort(own, kind="stable").astype(np.int32)
            own = own[order]
            cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.zeros(0, int)
            limits = np.append(cuts, len(own)).astype(np.int32)
            yield _rows(
                segment,
                len(cuts),
                word=own[cuts],
                n=np.diff(limits),
                positions=pa.ListArray.from_arrays(pa.array(limits), pa.array(order)),
            )
            yield _rows(
                segment,
                stop - row,
                doc=np.arange(stop - row) + (segment << 24),
                doc_id=batch.column("doc_id")[row:stop],
                text_key=batch.column("text_key")[row:stop],
                first=(counts[row:stop] - counts[row]).astype(np.int32),
                n_words=np.diff(counts[row : stop + 1]).astype(np.int32),
            )
            segment += 1


_INDEX_TYPES = {
    "segment": pa.int64(), "word": pa.int64(), "n": pa.int32(), "positions": pa.list_(pa.int32()),
    "doc": pa.int64(), "doc_id": pa.int64(), "text_key": pa.int64(), "first": pa.int32(), "n_words": pa.int32(),
}


def _rows(segment: int, length: int, **columns) -> pa.RecordBatch:
    columns["segment"] = np.full(length, segment)
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[k], kind) if k in columns else pa.nulls(length, kind) for k, kind in _INDEX_TYPES.items()],
        names=list(_INDEX_TYPES),
    )


def build_index(documents: DataFrame, path: str) -> DataFrame:
    """Write the index of ``documents`` (doc_id, text) to ``path`` and return it.

    Every row is one document, also where ids are null or repeated; a null or
    empty text has no words. Other columns are not read.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"
    )
    rows.mapInArrow(_index_batches, INDEX).write.mode("overwrite").parquet(path)
    return documents.sparkSession.read.schema(INDEX).parquet(path)


def _window_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = word_hashes(batch.column("text"), ALPHANUMERIC)
        ids, starts, cut = [], [], []
        for item, a, b in zip(batch.column("item_id").to_pylist(), counts, counts[1:]):
            for k in range(max(min(1, b - a), b - a - size + 1)):
                ids.append(item)
                starts.append(k)
                cut.append(words[a + k : min(b, a + k + size)].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(starts, pa.int32()), pa.array(cut, pa.list_(pa.int64()))],
            names=["item_id", "item_from", "words"],
        )


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All runs of ``size`` consecutive words of the items (item_id, text).

    An item of fewer words, but not none, is one window.
    """
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return rows.mapInArrow(lambda b: _window_batches(b, size), WINDOWS)


def _intersect(windows: pa.Table, segment: pa.Table, slop: int) -> pa.Table:
    """Occurrences of the windows in one segment, merged where they overlap."""
    windows, segment = windows.combine_chunks(), segment.combine_chunks()
    is_doc = np.asarray(segment["word"].is_null())
    docs = segment.filter(pa.array(is_doc)).sort_by("first")
    found = _occurrences(windows, segment.filter(pa.array(~is_doc)).sort_by("word"), slop)
    first, n_words = np.asarray(docs["first"]), np.asarray(docs["n_words"])
    full = np.flatnonzero(n_words)
    at, window, length = found
    home = full[np.searchsorted(first[full], np.maximum(at, 0), "right") - 1] if len(at) else at
    fits = (at >= first[home]) & (at + length <= first[home] + n_words[home])
    at, window, length, home = at[fits], window[fits], length[fits], home[fits]
    items = windows["item_id"].combine_chunks().dictionary_encode()
    items = items.combine_chunks() if isinstance(items, pa.ChunkedArray) else items
    item = np.asarray(items.indices.fill_null(-1))[window]
    item_from = np.asarray(windows["item_from"])[window]
    order = np.lexsort((at, at - item_from, item, home))
    at, home, item, item_from, length = (x[order] for x in (at, home, item, item_from, length))
    line = np.stack([home, item, at - item_from]) if len(at) else np.zeros((3, 0), int)
    new = np.ones(len(at), bool)
    new[1:] = (line[:, 1:] != line[:, :-1]).any(axis=0)
    # How far the windows of a line have reached; items that share an id have windows of different lengths.
    number = np.cumsum(new) << 40
    reached = np.maximum.accumulate(number + at + length) - number
    new[1:] |= at[1:] > reached[:-1]
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1 if len(heads) else heads
    start = first[home[heads]]
    return pa.table(
        {
            "doc": pa.array(np.asarray(docs["doc"])[home[heads]], pa.int64()),
            "item_id": items.dictionary.take(pa.array(item[heads], mask=item[heads] < 0)).cast(pa.string()),
            "doc_from": pa.array((at[heads] - start), pa.int32()),
            "doc_to": pa.array((reached[tails] - start), pa.int32()),
            "item_from": pa.array(item_from[heads], pa.int32()),
        }
    )


def _occurrences(windows: pa.Table, postings: pa.Table, slop: int):
    """Places (position in the segment, window, words in it) where a window's words all stand."""
    lists = postings["positions"].combine_chunks()
    limits = np.concatenate([[0], np.cumsum(np.asarray(postings["n"]))])
    terms = np.asarray(postings["word"])
    # One sorted array of (word, position) serves all intersections.
    table = (np.repeat(np.arange(len(terms)), np.diff(limits)) << 32) | np.asarray(lists.flatten())
    steps = windows["steps"].combine_chunks()
    begin = np.asarray(steps.offsets)
    length = np.diff(begin)
    flat = steps.flatten()
    word, offset = np.asarray(flat.field("word")), np.asarray(flat.field("offset"))
    rank = np.minimum(np.searchsorted(terms, word), max(0, len(terms) - 1))
    missing = terms[rank] != word if len(terms) else np.ones(len(word), bool)
    begin = begin[:-1] - begin[0]
    alive = np.flatnonzero(np.add.reduceat(missing, begin) == 0) if len(begin) else begin
    seeds = limits[rank[begin[alive]] + 1] - limits[rank[begin[alive]]]
    found = [(np.zeros(0, np.int64),) * 3]
    # The lists of the rarest words are taken in runs of bounded total length.
    runs = np.cumsum(seeds) // (1 << 21)
    for run in np.unique(runs):
        own, n = alive[runs == run], seeds[runs == run]
        window = np.repeat(own, n)
        first = begin[own]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = (table[np.repeat(limits[rank[first]], n) + inner] & 0xFFFFFFFF) - np.repeat(offset[first], n)
        for k in range(1, int(length[own].max())):
            more = length[window] > k
            step = begin[window] + np.where(more, k, 0)
            due = at + offset[step]
            key = (rank[step] << 32) + np.maximum(due - slop, 0)
            near = table[np.minimum(np.searchsorted(table, key), len(table) - 1)]
            keep = ~more | ((near >= key) & (near <= (rank[step] << 32) + due + slop) & (due + slop >= 0))
            at, window = at[keep], window[keep]
        found.append((at, window, length[window]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_passages(index: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """Passages of documents that repeat windows of test items.

    Returns one row per document, item and unbroken passage: doc (the index's
    own document number), item_id, the words from doc_from up to doc_to of the
    document, and the word of the item where the passage begins. Windows with a
    word that no document has are dropped before any list is read.
    """
    postings = index.where("word is not null")
    words = windows.select(F.explode("words").alias("word")).distinct()
    frequency = postings.select("word", "n").join(words, "word", "left_semi").groupBy("word").agg(F.sum("n").alias("total"))
    steps = (
        windows.select("item_id", "item_from", "words", F.posexplode("words").alias("offset", "word"))
        .join(frequency, "word")
        .groupBy("item_id", "item_from", "words")
        .agg(F.array_sort(F.collect_set(F.struct("total", "offset", "word"))).alias("steps"))
        .where("size(steps) = size(words)")
        .select("item_id", "item_from", "steps", F.col("steps")[0]["word"].alias("word"))
    )
    queries = postings.select(F.col("segment").alias("at"), "word").join(steps, "word").drop("word")
    columns = ["segment", "word", "n", "positions", "doc", "first", "n_words"]
    needed = postings.select(columns).join(words, "word", "left_semi").select(columns)
    needed = needed.unionAll(index.where("word is null").select(columns))
    return (
        queries.groupBy("at")
        .cogroup(needed.groupBy("segment"))
        .applyInArrow(lambda w, s: _intersect(w, s, slop), PASSAGES)
    )


def contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """One row per indexed document: words in it, words inside passages, and the items found.

    item_ids has the distinct ids of the items, sorted as strings; items with a
    null id count as hits but have no place in the list.
    """
    by_doc = Window.partitionBy("doc").orderBy("doc_from", "doc_to")
    before = F.coalesce(F.max("doc_to").over(by_doc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hits = (
        passages.withColumn("fresh", F.greatest(F.lit(0), F.col("doc_to") - F.greatest("doc_from", before)))
        .groupBy("doc")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.where("word is null")
        .select("doc", "doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def scan_for_items(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Index ``documents`` in a new shared folder and return ``contamination`` by ``items``."""
    index = build_index(documents, run_dir(documents.sparkSession, "positional_index"))
    return contamination(index, find_passages(index, item_windows(items, size), slop))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it repeats ten-word windows of the benchmark items."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return scan_for_items(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
