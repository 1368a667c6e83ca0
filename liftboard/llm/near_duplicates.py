"""All near-duplicate texts, by an exact Jaccard join on word shingles.

If two sets overlap enough, then under any fixed order of all shingles they
share one of the first few of their own: those sets' prefixes. With prefixes m
shingles longer, they share m more. Several orders give several such tests, and
only pairs that pass all of them are compared. The first order puts shingles with
a rare word first, which keeps the groups of texts that share a prefix shingle
small. The others go by a hash, and their longer prefixes tell texts that share
a passage from texts that are alike. Of these prefixes only the parities of their
hashed shingles travel, a few bits a shingle: two prefixes differ in at least as
many shingles as their parities do, so no similar pair fails the test. Texts are
moved only for pairs that pass it.

Pairs are not listed within groups of copies. Equal sets are one class from the
start. In each group that shares a prefix shingle, the classes are first compared
with one leader; classes that are linked by then need no further comparison. Of the
rest, small groups list all pairs from different components. Large groups are cut
into blocks of bounded size, and the classes that their leader did not reach are
compared with all others, two blocks at a time: first by their parities, then, for
those with a possible partner, by a matrix product that counts what all their pairs
share. Only links leave the task. The components are therefore exactly those of all
links.

Words are parted by ASCII white space, with A-Z lower-cased. Sets and shingles
are told apart by 64-bit hashes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.other_columns import with_texts_only
from liftboard.llm.words import NOT_SPACE, mix, shingle_hashes, word_hashes
from liftboard.session import run_dir, table_path

# So many of the most frequent words are known to every task; all others count as rare.
FREQUENT_WORDS = 1 << 18
ORDERS = 3
SMALL_GROUP = 16
# Shingles in one block of a large group, where each set counts as LEAST_SHINGLES or more, and columns of its matrices at a time.
BLOCK_SHINGLES = 1 << 20
LEAST_SHINGLES = 1 << 9
COLUMNS = 1 << 12
MORE_SHARED = 2
# Rows of the table that tells which rows of a large one a join may need; each stands for 64 hash values.
MARKS = 1 << 17

SETS = "doc_id long, text_key long, set_key long, n int, prefix array<long>, parities array<binary>"
BLOCK_MEMBERS = "leader long, low long, high long, own long, set_key long, component long, n int"


def text_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The set of a text's shingles, ascending; fewer than ``size`` words make one shingle."""
    return np.unique(shingle_hashes(words, min(size, len(words)))) if len(words) else words


def frequent_words(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the FREQUENT_WORDS most frequent words of all texts, ascending, and the bit lengths of their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(batch.column("text"), NOT_SPACE)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words, n = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    order = np.argsort(words)
    return words[order], np.ceil(np.log2(n[order] + 1)).astype(np.uint64)


def missing(n, percent: int):
    """How many shingles of a set of size ``n`` a similar set may lack."""
    return n - -(-percent * n // 100)


def longer_prefix(n, percent: int):
    """Length of a set's prefix under all orders but the first."""
    return np.minimum(n, missing(n, percent) + 1 + n // MORE_SHARED)


def most_different(n_a, n_b, percent: int):
    """In how many shingles the longer prefixes of two similar sets may differ.

    All shingles that the sets share and that the prefix with the lower end holds are in both.
    """
    a, b = longer_prefix(n_a, percent), longer_prefix(n_b, percent)
    return a + b - 2 * np.minimum(a - missing(n_a, percent), b - missing(n_b, percent))


def parity_bits(prefix: np.ndarray, n: int) -> bytes:
    """For each of two to four times ``n`` hash values, whether an odd number of shingles has it."""
    width = max(64, 2 << int(n).bit_length())
    return np.packbits(np.bincount((prefix & np.uint64(width - 1)).astype(np.int64), minlength=width).astype(np.uint8) & 1, bitorder="little").tobytes()


def fold(parities: bytes, size: int) -> bytes:
    """The same parities for fewer hash values, in ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint8).reshape(-1, size)).tobytes()


def differences(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """In how many parities each of ``a`` differs from each of ``b``, at the width of the narrower."""
    out = np.zeros((len(a), len(b)), np.float32)
    rows = [{w: [k for k, x in enumerate(side) if len(x) == w] for w in set(map(len, side))} for side in (a, b)]
    for wide_a, at_a in rows[0].items():
        for wide_b, at_b in rows[1].items():
            size = min(wide_a, wide_b)
            x, y = (
                np.unpackbits(np.frombuffer(b"".join(fold(side[k], size) for k in at), np.uint8).reshape(len(at), size), axis=1).astype(np.float32)
                for side, at in ((a, at_a), (b, at_b))
            )
            out[np.ix_(at_a, at_b)] = x.sum(axis=1)[:, None] + y.sum(axis=1) - 2 * (x @ y.T)
    return out


class _Sets:
    """Hashes, sizes and prefixes of texts' shingle sets."""

    def __init__(self, frequent: tuple[np.ndarray, np.ndarray], size: int, percent: int):
        self.frequent, self.levels = frequent
        self.size, self.percent = size, percent

    def __call__(self, column: pa.Array) -> Iterator[tuple[int | None, int, np.ndarray | None, list[bytes] | None]]:
        """For each text the hash of its set, its size, its first prefix and the parities of the others; without words, None and 0."""
        words, before = word_hashes(column, NOT_SPACE)
        level = np.zeros(len(words), np.uint64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            level = np.where(self.frequent[at] == words, self.levels[at], np.uint64(0))
        for a, b in zip(before, before[1:]):
            width = min(self.size, b - a)
            if not width:
                yield None, 0, None, None
                continue
            shingles, at = np.unique(shingle_hashes(words[a:b], width), return_index=True)
            rarest = np.lib.stride_tricks.sliding_window_view(level[a:b], width).min(axis=1)[at] << np.uint64(56)
            n, spread = len(shingles), mix(shingles)
            length, longer = missing(n, self.percent) + 1, int(longer_prefix(n, self.percent))
            first = np.partition(rarest | spread >> np.uint64(8), length - 1)[:length]
            others = (np.partition(mix(shingles + np.uint64(k)), longer - 1)[:longer] for k in range(1, ORDERS))
            yield int(spread.sum().view(np.int64)), n, first, [parity_bits(x, n) for x in others]


def components(links: DataFrame, folder: str) -> DataFrame:
    """node and component, the smallest node that it can reach, for all nodes of ``links`` (a, b).

    Two steps take turns until nothing changes: every node's larger neighbours are
    tied to its smallest one, and then its smaller ones are. Each keeps all
    components whole, and the number of turns grows as the logarithm of their size.
    """
    spark, before, turn = links.sparkSession, None, 0
    edges = links.where("a != b").select("a", "b")
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        path = os.path.join(folder, f"turn-{turn}")
        small.select("e.a", F.col("e.low").alias("b")).where("a != b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _may_be_similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = most_different(*(batch.column(c).to_numpy().astype(np.int64) for c in ("n_a", "n_b")), percent)
            passed = []
            for row, limit in zip(zip(batch.column("parities_a").to_pylist(), batch.column("parities_b").to_pylist()), most):
                different = []
                for a, b in zip(*row):
                    size = min(len(a), len(b))
                    a, b = (int.from_bytes(fold(x, size) if len(x) > size else x) for x in (a, b))
                    different.append((a ^ b).bit_count())
                passed.append(max(different) <= limit)
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return run


def _compare(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for name in ("text_a", "text_b"):
                words, before = word_hashes(batch.column(name), NOT_SPACE)
                sets.append([text_shingles(words[a:b], size) for a, b in zip(before, before[1:])])
            shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)], int)
            either = np.array([len(a) + len(b) for a, b in zip(*sets)], int) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * either))

    return run


def shared_counts(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many distinct values each array of ``a`` shares with each array of ``b``."""
    values, rows = [np.concatenate(x) for x in (a, b)], [np.repeat(np.arange(len(x)), list(map(len, x))) for x in (a, b)]
    common = np.intersect1d(*values)
    out = np.zeros((len(a), len(b)), np.float32)
    if not len(common):
        return out
    places = []
    for value, row in zip(values, rows):
        at = np.minimum(np.searchsorted(common, value), len(common) - 1)
        found = np.flatnonzero(common[at] == value)
        found = found[np.argsort(at[found], kind="stable")]
        places.append((at[found], row[found]))
    for begin in range(0, len(common), COLUMNS):
        sides = []
        for (at, row), side in zip(places, (a, b)):
            cut = slice(*np.searchsorted(at, [begin, begin + COLUMNS]))
            has = np.zeros((len(side), min(COLUMNS, len(common) - begin)), np.float32)
            has[row[cut], at[cut] - begin] = 1
            sides.append(has)
        out += sides[0] @ sides[1].T
    return out


def _block_pairs(block: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of a pair of blocks, and which of their pairs lie apart and are of similar size."""
    own, component, n = (block.column(name).to_numpy() for name in ("own", "component", "n"))
    first, second = (np.flatnonzero(own == block.column(name)[0].as_py()) for name in ("low", "high"))
    a, b = n[first][:, None].astype(np.int64), n[second].astype(np.int64)
    return first, second, (component[first][:, None] != component[second]) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))


def _partnered(percent: int):
    """Those sets of two blocks, or of one, whose parities allow a link between components."""

    def run(block: pa.Table) -> pa.Table:
        first, second, possible = _block_pairs(block, percent)
        n, parities = block.column("n").to_numpy().astype(np.int64), block.column("parities").to_pylist()
        if possible.any():
            most = most_different(n[first][:, None], n[second], percent)
            for k in range(ORDERS - 1):
                possible &= differences([parities[r][k] for r in first], [parities[r][k] for r in second]) <= most
        found = np.union1d(first[possible.any(axis=1)], second[possible.any(axis=0)])
        return block.drop_columns("parities").take(pa.array(found, pa.int64()))

    return run


def _compare_blocks(size: int, percent: int):
    """Ties between the sets of two blocks, or of one, that make the same components as all their links."""

    def run(block: pa.Table) -> pa.Table:
        keys = block.column("set_key").to_numpy()
        n = block.column("n").to_numpy().astype(np.int64)
        first, second, linked = _block_pairs(block, percent)
        if linked.any():
            words, before = word_hashes(block.column("text").combine_chunks(), NOT_SPACE)
            sets = [text_shingles(words[x:y], size) for x, y in zip(before, before[1:])]
            shared = shared_counts([sets[r] for r in first], [sets[r] for r in second]).astype(np.int64)
            linked &= 100 * shared >= percent * (n[first][:, None] + n[second] - shared)
        a, b = np.nonzero(linked)
        a, b, root = first[a], second[b], np.arange(len(n))
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            np.minimum.at(lower, b, root[a])
            if (lower == root).all():
                break
            root = lower
        tied = np.flatnonzero(root != np.arange(len(n)))
        return pa.table({"a": keys[root[tied]], "b": keys[tied]})

    return run


def rows_near(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those whose ``columns`` equal no row of ``keys``, so that a join moves fewer.

    The table sent to all tasks has at most MARKS rows, whatever the number of keys.
    """
    place = lambda: F.pmod(F.xxhash64(*columns), F.lit(64 * MARKS))
    bit = lambda x: F.expr(f"shiftleft(1L, cast({x} % 64 as int))")
    marks = keys.select(place().alias("_place")).groupBy(F.floor(F.col("_place") / 64).alias("_mark")).agg(F.bit_or(bit("_place")).alias("_bits"))
    placed = rows.withColumn("_at", place())
    near = placed.join(F.broadcast(marks), F.floor(F.col("_at") / 64) == F.col("_mark"))
    return near.where(F.col("_bits").bitwiseAND(bit("_at")) != 0).select(rows.columns)


class _Join:
    """One run of the join; what it has found so far lies in the new folder ``folder``."""

    def __init__(self, documents: DataFrame, size: int, percent: int, folder: str):
        self.spark, self.size, self.percent = documents.sparkSession, size, percent
        self.folder = folder
        self.documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
        self.frequent = self.spark.sparkContext.broadcast(frequent_words(documents))
        self.sets = self.stored(self.documents.mapInArrow(self._find_sets(), SETS), "sets")

    def stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        rows.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def _find_sets(self):
        frequent, size, percent = self.frequent, self.size, self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sets = _Sets(frequent.value, size, percent)
            for batch in batches:
                rows = list(sets(batch.column("text")))
                keys, n = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32())
                first = pa.array([None if r[2] is None else r[2].view(np.int64) for r in rows], pa.list_(pa.int64()))
                parities = pa.array([r[3] for r in rows], pa.list_(pa.binary()))
                columns = [batch.column("doc_id"), batch.column("text_key"), keys, n, first, parities]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "set_key", "n", "prefix", "parities"])

        return run

    def texts_of(self, keys: DataFrame, name: str) -> DataFrame:
        """set_key and one text of each set among ``keys``."""
        keys = keys.select("set_key").distinct()
        rows = rows_near(self.sets.select("set_key", "text_key", "doc_id"), keys, "set_key").join(keys, "set_key", "left_semi")
        copies = rows.groupBy("set_key", "text_key", "doc_id").agg(F.count(F.lit(1)).alias("copies"))
        one = copies.groupBy("set_key").agg(F.min(F.struct("copies", "text_key", "doc_id")).alias("one"))
        wanted = self.stored(one.select("set_key", "one.copies", "one.text_key", "one.doc_id"), f"{name}-wanted")
        found = rows_near(self.documents, wanted, "text_key", "doc_id")
        wanted = wanted.withColumnsRenamed({"text_key": "key", "doc_id": "id"})
        found = found.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
        repeated = found.where("copies > 1").groupBy("set_key").agg(F.min("text").alias("text"))
        return self.stored(found.where("copies = 1").select("set_key", "text").unionAll(repeated), f"{name}-texts")

    def with_sides(self, pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
        """Distinct ``pairs`` (a, b) with ``columns`` of both sets' ``rows``, named for their side."""
        for x in "ab":
            pairs = pairs.join(rows.select(F.col("set_key").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns)), x)
        return pairs

    def links(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the ``pairs`` (a, b; a < b) of sets that are similar."""
        drawn = self.stored(pairs.select("a", "b").distinct(), f"{name}-drawn")
        sized = self.with_sides(drawn, self.candidates, "n").where(f"100 * least(n_a, n_b) >= {self.percent} * greatest(n_a, n_b)")
        sized = self.with_sides(self.stored(sized, f"{name}-sized"), self.candidates, "parities")
        passed = self.stored(sized.mapInArrow(_may_be_similar(self.percent), "a long, b long"), f"{name}-passed")
        texts = self.texts_of(passed.select(F.explode(F.array("a", "b")).alias("set_key")), name)
        found = self.with_sides(passed, texts, "text").select("a", "b", "text_a", "text_b")
        return self.stored(found.mapInArrow(_compare(self.size, self.percent), "a long, b long"), f"{name}-links")

    def components(self) -> DataFrame:
        """set_key and component of all sets with a link to another."""
        rows = self.sets.select("set_key", F.explode("prefix").alias("shingle"))
        groups = rows.groupBy("shingle").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
        members = self.stored(rows.join(groups.where("leader != last"), "shingle").select("shingle", "leader", "set_key").distinct(), "members")
        keys = members.select("set_key").distinct()
        rows = rows_near(self.sets.select("set_key", "n", "parities"), keys, "set_key").join(keys, "set_key", "left_semi")
        self.candidates = self.stored(rows.groupBy("set_key").agg(F.first("n").alias("n"), F.first("parities").alias("parities")), "candidates")
        links = self.links(members.where("set_key != leader").select(F.col("leader").alias("a"), F.col("set_key").alias("b")), "leaders")
        found = components(links, os.path.join(self.folder, "components-leaders")).withColumnRenamed("node", "set_key")
        labelled = members.select("shingle", "set_key").join(found, "set_key", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "set_key"))
        groups = labelled.groupBy("shingle").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min(F.struct("set_key", "component")).alias("leader"),
            F.count("set_key").alias("members"),
        ).where("low != high")
        members = self.stored(labelled.join(groups, "shingle").select("shingle", "set_key", "component", "leader", "members"), "unlinked")
        small = members.where(F.col("members") <= SMALL_GROUP)
        other = small.select("shingle", F.col("set_key").alias("b"), F.col("component").alias("other"))
        pairs = small.withColumnRenamed("set_key", "a").join(other, "shingle").where("component != other and a < b")
        large = self.block_links(members.where(F.col("members") > SMALL_GROUP))
        return components(links.unionAll(self.links(pairs, "small")).unionAll(large), os.path.join(self.folder, "components"))

    def block_links(self, members: DataFrame) -> DataFrame:
        """Ties between different components of large groups.

        Groups with the same leader are compared as one. Blocks of sets outside the
        leader's component come first; each meets all blocks, and the others only these.
        """
        apart = F.col("component") != F.col("leader.component")
        rows = members.select(F.col("leader.set_key").alias("leader"), "set_key", "component", apart.alias("apart")).distinct()
        rows = self.stored(rows.join(self.candidates.select("set_key", "n"), "set_key"), "large")
        blocks = lambda which: F.ceil(F.coalesce(F.sum(F.when(which, F.greatest("n", F.lit(LEAST_SHINGLES)))), F.lit(0)) / BLOCK_SHINGLES)
        sizes = rows.groupBy("leader").agg(blocks(F.col("apart")).alias("first"), blocks(~F.col("apart")).alias("rest"))
        own = F.when(F.col("apart"), F.expr("pmod(xxhash64(set_key, 1), first)")).otherwise(F.expr("first + pmod(xxhash64(set_key, 1), rest)"))
        rows = rows.drop("n").join(sizes, "leader").withColumn("own", own)
        rows = rows.join(self.candidates, "set_key").withColumn("met", F.explode(F.expr("sequence(0, if(apart, first + rest, first) - 1)")))
        rows = rows.select("leader", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "set_key", "component", "n", "parities")
        rows = self.stored(rows.groupBy("leader", "low", "high").applyInArrow(_partnered(self.percent), BLOCK_MEMBERS), "large-passed")
        rows = rows.join(self.texts_of(rows, "large"), "set_key")
        ties = rows.groupBy("leader", "low", "high").applyInArrow(_compare_blocks(self.size, self.percent), "a long, b long")
        return self.stored(ties, "large-links")


def _grouped(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, text_key, n (shingles) and component of every document; component is null for texts without words.

    The result is stored, and the tables of the steps before it are removed.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near_duplicates")
    steps, groups = (os.path.join(folder, name) for name in ("steps", "groups"))
    join = _Join(documents, size, percent, steps)
    found = join.components().withColumnRenamed("node", "set_key")
    rows = join.sets.select("doc_id", "text_key", "set_key", "n").join(found, "set_key", "left")
    rows.select("doc_id", "text_key", "n", F.coalesce("component", "set_key").alias("component")).write.parquet(groups)
    done = spark._jvm.org.apache.hadoop.fs.Path(steps)
    done.getFileSystem(spark._jsc.hadoopConfiguration()).delete(done, True)
    return spark.read.parquet(groups)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document (doc_id, text).

    Texts are linked if ``percent`` or more of the distinct shingles of ``size``
    words in either are in both. There is one row per input row: doc_id, text_key
    (a hash of the text), n_shingles and component_id, the smallest doc_id that
    links lead to, the document's own included. Texts without words have no
    links. Null ids don't count unless a group has no other.
    """
    rows = _grouped(documents, size, percent)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "text_key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest doc_id.

    Texts without words all stay. Of rows with equal id and text one stays. Other
    columns may have any names.
    """
    return with_texts_only(documents, lambda rows: _first_of_each_group(rows, size, percent))


def _first_of_each_group(documents: DataFrame, size: int, percent: int) -> DataFrame:
    rows = _grouped(documents, size, percent)
    by_row = rows.groupBy("doc_id", "text_key").agg(
        F.min("component").alias("component"), F.max("n").alias("n"), F.count(F.lit(1)).alias("copies")
    )
    # Several texts may have a group's smallest id, or no id; the first of them by hash stays.
    keepers = by_row.groupBy("component", F.when(F.col("n") == 0, F.col("text_key")).alias("alone"), F.when(F.col("n") == 0, F.col("doc_id")).alias("id")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "copies")).alias("kept")
    ).select("kept.doc_id", "kept.text_key", "kept.copies")
    keyed = documents.withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(keepers.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("copies").alias("_copies")),
                      keyed["doc_id"].eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    single = kept.where("_copies = 1").select(documents.columns)
    return single.unionAll(kept.where("_copies > 1").dropDuplicates(["_id", "_key"]).select(documents.columns))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word shingles."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(documents, 4, 85).select("doc_id", "n_shingles", "component_id")
