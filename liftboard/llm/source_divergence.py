"""How the sources of a corpus differ in their wording, language by language.

Most terms of a corpus are rare, and rare terms are left out. A first pass over the
texts therefore counts, in how many documents of a language each term stands, with
the term as a 64-bit digest; nothing else is shuffled. The digests of common terms
are marked in a bitmap of fixed size, which every task gets. The second pass counts
by source, and only what is marked. The terms' texts go another way, once for each
task, to find the smallest and the largest text of each digest. If these differ, terms
collide there, and a third pass counts them apart by their text. Texts are joined
back only to the rows that name a term.

A term is a run of ASCII letters, with A-Z lower-cased, and non-ASCII characters.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftboard.llm.words import LOWER, mix, running_hash, span_hash, text_slices, word_spans
from liftboard.session import run_dir, table_path

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole numbers of billionths, so that sums don't depend on the order of rows.
SHARE_UNIT = 1_000_000_000
# What every count gets on top, so that no term has a share of nothing.
SMOOTHING = 5

# Bytes of text that are counted at once, and cells of one block of shares.
COUNTED_BYTES = 1 << 20
BLOCK_CELLS = 1 << 20
# Bits of the bitmap of common terms (8 MB). The more terms, the more rare ones slip through to be dropped later.
MARKS = 1 << 26

# Letters a-z, after lower-casing, and everything beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[0x61:0x7B] = LETTERS[0x80:] = True

# Rows with a source are counts, with the term's text only where digests collide. The others give the text of a digest.
COUNTS = "lang string, source string, digest long, term string, n long, documents long"


def _unlike(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, group: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which words differ from the word number ``first`` in their text or group."""
    differs = (sizes != sizes[first]) | (group != group[first])
    same = np.flatnonzero(~differs)
    ends = np.cumsum(sizes[same])
    inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes[same], sizes[same])
    unequal = data[np.repeat(starts[same], sizes[same]) + inside] != data[np.repeat(starts[first[same]], sizes[same]) + inside]
    differs[same[np.searchsorted(ends, np.flatnonzero(unequal), "right")]] = True
    return differs


def _count_slice(data: np.ndarray, offsets: np.ndarray, group: np.ndarray, mask: int):
    """For every term of every group of texts: group, digest, the term's limits in ``data``, occurrences and texts."""
    data = LOWER[data]
    starts, ends, before = word_spans(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(group)), np.diff(before))
    digest = span_hash(running_hash(data), starts, ends) & np.uint64(mask)
    key, own = mix(digest ^ mix(group[text].astype(np.uint64) + np.uint64(1))), group[text]
    while True:
        order = np.argsort(key, kind="stable")
        fresh = np.ones(len(order), bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        at = np.flatnonzero(fresh)
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(order[at], np.diff(np.append(at, len(order))))
        differs = _unlike(data, starts, ends - starts, own, first)
        if not differs.any():
            break
        # Terms whose keys collide get another one.
        key[differs] = mix(key[differs] + np.uint64(1))
    new_text = fresh.copy()
    new_text[1:] |= text[order[1:]] != text[order[:-1]]
    one = order[at]
    count = np.diff(np.append(at, len(order)))
    texts = np.add.reduceat(new_text, at, dtype=np.int64) if len(at) else count
    return data, own[one], digest[one], starts[one], ends[one], count, texts


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts between ``starts`` and ``ends`` one after the other, and their sizes."""
    sizes = ends - starts
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return data[np.repeat(starts, sizes) + inside], sizes


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    limits = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(limits), pa.py_buffer(data))


def _firsts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows of ``keys`` together, and where in it each of these groups begins."""
    order = np.lexsort(keys)
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return order, np.flatnonzero(fresh)


def _add_up(own: np.ndarray, digest: np.ndarray, *counts: np.ndarray):
    """The sums of ``counts`` for each group and digest."""
    order, at = _firsts(digest, own)
    sums = [np.add.reduceat(c[order], at) if len(at) else c for c in counts]
    return own[order[at]], digest[order[at]], *sums


def _texts_of_digests(lang: np.ndarray, digest: np.ndarray, data: np.ndarray, sizes: np.ndarray):
    """Rows that name each text of each digest in a language, most of them once: lang, digest, texts and sizes."""
    order, at = _firsts(digest, lang)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(order[at], np.diff(np.append(at, len(order))))
    starts = np.cumsum(sizes) - sizes
    keep = _unlike(data, starts, sizes, lang, first)
    keep[order[at]] = True
    return lang[keep], digest[keep], *_cut(data, starts[keep], (starts + sizes)[keep])


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    column = column.dictionary_encode()
    return column.indices.to_numpy().astype(np.int64), column.dictionary


def _count_documents(mask: int):
    """lang, digest and the documents that have it, for each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, names = _codes(batch.column("lang"))
            found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for row, data, offsets in text_slices(batch.column("text"), COUNTED_BYTES):
                _, own, digest, _, _, _, texts = _count_slice(data, offsets, lang[row : row + len(offsets) - 1], mask)
                found.append((own, digest, texts))
            own, digest, texts = _add_up(*map(np.concatenate, zip(*found)))
            columns = [names.take(pa.array(own)), pa.array(digest.view(np.int64)), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "digest", "documents"])

    return run


def _rows(lang: pa.Array, source: pa.Array | None = None, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    types = {"source": pa.string(), "digest": pa.int64(), "term": pa.string(), "n": pa.int64(), "documents": pa.int64()}
    columns["source"] = source
    filled = [pa.nulls(len(lang), t) if columns.get(name) is None else pa.array(columns[name]) for name, t in types.items()]
    return pa.RecordBatch.from_arrays([lang, *filled], names=["lang", *types])


def _count_terms(mask: int, marked: Broadcast, apart: bool = False):
    """Counts of the marked terms by source; a row without a digest names each source, even one without terms.

    If ``apart``, each text of a digest has its own counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(marked.value, np.uint8)
        for batch in batches:
            (lang, langs), (source, sources) = _codes(batch.column("lang")), _codes(batch.column("source"))
            group, found, texts = lang * len(sources) + source, [], []
            names = lambda own: (langs.take(pa.array(own // len(sources))), sources.take(pa.array(own % len(sources))))
            for row, data, offsets in text_slices(batch.column("text"), COUNTED_BYTES):
                data, *counts = _count_slice(data, offsets, group[row : row + len(offsets) - 1], mask)
                place = (counts[1] % np.uint64(MARKS)).astype(np.int64)
                common = (marks[place >> 3] >> (place & 7) & 1).astype(bool)
                own, digest, starts, ends, n, documents = (x[common] for x in counts)
                cut = _cut(data, starts, ends)
                if apart:
                    yield _rows(*names(own), digest=digest.view(np.int64), term=_strings(*cut), n=n, documents=documents)
                else:
                    found.append((own, digest, n, documents))
                    texts.append(_texts_of_digests(own // len(sources), digest, *cut))
            if found:
                own, digest, n, documents = _add_up(*map(np.concatenate, zip(*found)))
                yield _rows(*names(own), digest=digest.view(np.int64), n=n, documents=documents)
                own, digest, *cut = _texts_of_digests(*map(np.concatenate, zip(*texts)))
                yield _rows(langs.take(pa.array(own)), digest=digest.view(np.int64), term=_strings(*cut))
            yield _rows(*names(np.unique(group)))

    return run


def _marks(common: DataFrame) -> bytes:
    """A bitmap with the digests of ``common``, modulo MARKS; it reaches the driver in pieces of 4 KB, packed by Spark."""
    place = F.expr(f"1 + pmod(digest, {MARKS})")
    pieces = common.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = bytearray(MARKS // 8)
    for piece, bits in pieces.collect():
        marks[(piece - 1) * len(bits) : piece * len(bits)] = bits
    return bytes(marks)


def _share(n: Column | str, total: str, terms: str) -> Column:
    """1 + the smoothed share of ``n``, in billionths, rounded down."""
    return F.expr(f"1 + cast({n} + {SMOOTHING} as decimal(28, 0)) * {SHARE_UNIT} div ({total} + {SMOOTHING} * {terms})")


def _distances(key: tuple, shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums of absolute differences between the shares of all pairs of sources, over the terms of one block."""
    names, rest = sources.column("source").combine_chunks(), sources.column("rest").to_numpy()
    column = pc.index_in(shares.column("source"), names).to_numpy()
    term, row = np.unique(shares.column("place").to_numpy(), return_inverse=True)
    table = np.tile(rest, (len(term), 1))
    table[row, column] = shares.column("p").to_numpy()
    sums = np.array([np.abs(table - table[:, k : k + 1]).sum(axis=0) for k in range(len(names))], np.int64)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([key[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": sums[a, b]})


class _Audit:
    def __init__(self, documents: DataFrame, least: int, digest_bits: int):
        self.spark, self.folder = documents.sparkSession, run_dir(documents.sparkSession, "source_divergence")
        texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
        mask = (1 << digest_bits) - 1
        common = texts.select("lang", "text").mapInArrow(_count_documents(mask), "lang string, digest long, documents long")
        common = common.groupBy("lang", "digest").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
        marked = self.spark.sparkContext.broadcast(_marks(common))
        counted = self.stored(texts.mapInArrow(_count_terms(mask, marked), COUNTS), "counted")

        sums = [F.sum(c).alias(c) for c in ("n", "documents")]
        rows = counted.where("digest is not null and source is not null").groupBy("lang", "source", "digest").agg(*sums)
        rows = self.stored(rows, "rows")
        by_digest = self.stored(rows.groupBy("lang", "digest").agg(*sums).where(F.col("documents") >= least), "by_digest")
        spelled = counted.where("source is null").groupBy("lang", "digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
        self.spelled = self.stored(spelled, "spelled")
        collided = self.spelled.where("low != high").select("lang", "digest")
        single = F.lit(None).cast("string").alias("split")
        totals = by_digest.select("lang", "digest", single, F.col("n").alias("lang_n"))
        rows = rows.select("lang", "source", "digest", single, "n", "documents")
        if not collided.isEmpty():
            # Of a digest with several terms, each is counted by itself.
            collided = self.stored(collided, "collided")
            marked = self.spark.sparkContext.broadcast(_marks(collided))
            apart = texts.mapInArrow(_count_terms(mask, marked, apart=True), COUNTS).join(collided, ["lang", "digest"])
            apart = self.stored(apart.groupBy("lang", "source", "digest", F.col("term").alias("split")).agg(*sums), "apart")
            exact = apart.groupBy("lang", "digest", "split").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            exact = exact.where(F.col("documents") >= least).drop("documents")
            totals = totals.join(collided, ["lang", "digest"], "left_anti").unionByName(exact)
            rows = rows.join(collided, ["lang", "digest"], "left_anti").unionByName(apart)
        self.terms = self.stored(totals, "terms")
        self.kept = self.stored(self.with_term(rows.drop("documents"), self.terms), "kept")

        langs = self.terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
        totals = self.kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sources = counted.where("digest is null").select("lang", "source").distinct()
        sources = sources.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
        self.sources = self.stored(sources, "sources")

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @staticmethod
    def with_term(rows: DataFrame, others: DataFrame) -> DataFrame:
        """``rows`` with the columns that ``others`` has for their terms."""
        others = others.withColumnsRenamed({"lang": "_lang", "digest": "_digest", "split": "_split"})
        same = (F.col("lang") == F.col("_lang")) & (F.col("digest") == F.col("_digest")) & F.col("split").eqNullSafe(F.col("_split"))
        return rows.join(others, same).drop("_lang", "_digest", "_split")

    def pairs(self) -> DataFrame:
        """lang, source, item (another source) and value, the distance of their shares."""
        cells = F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))
        sources = self.sources.withColumn("blocks", F.ceil(F.greatest(cells, F.lit(1)) / BLOCK_CELLS))
        shares = self.kept.join(sources, ["lang", "source"]).select(
            "lang", "source", F.xxhash64("digest", "split").alias("place"), "blocks", _share("n", "total", "terms").alias("p")
        ).withColumn("block", F.expr("pmod(place, blocks)"))
        # Nothing but a language without terms has no shares, and nothing to add up.
        rest = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)
        sources = sources.select("lang", "source", rest.alias("rest"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
        parts = shares.select("lang", "block", "source", "place", "p").groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
        parts = parts.applyInArrow(_distances, "lang string, source string, item string, value long")
        return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def telling_terms(self, top: int) -> DataFrame:
        """lang, source, item (a term) and value, for the terms whose share in a source exceeds that in its language the most."""
        rows = self.kept.join(self.sources, ["lang", "source"])
        rows = rows.withColumn("value", _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")).where("n > 0 and value > 0")
        # Texts decide ties, so all terms that tie with the last one are looked up.
        place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
        rows = rows.select("lang", "source", "digest", "split", "value").withColumn("place", place).where(F.col("place") <= top)
        return rows.join(self.spelled, ["lang", "digest"]).select("lang", "source", F.coalesce("split", "low").alias("item"), "value")


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``documents`` have lang, source and text; null counts as ''. A language keeps the
    terms that ``least`` of its documents or more have. There are two parts:

    pair: for each source and each other one of its language, the sum of the absolute
    differences between the shares of all kept terms;
    term: for each source, the ``top`` terms whose share there exceeds their share in
    the language, and by how much.

    Rows have a rank by value, the largest first; ties go by item. Shares are in
    billionths. Fewer ``digest_bits`` make more terms collide and change no result.
    """
    audit = _Audit(documents, least, digest_bits)
    parts = [audit.pairs().select("lang", "source", F.lit("pair").alias("part"), "item", "value")]
    parts.append(audit.telling_terms(top).select("lang", "source", F.lit("term").alias("part"), "item", "value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = parts[0].unionAll(parts[1]).withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all documents differ in their wording."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))
