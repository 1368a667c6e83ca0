"""Token ids of a corpus in compressed files, in the order of the documents.

``write_tokens`` sorts the documents by id, encodes their texts and stores blocks
of about a million ids, compressed by ``range_coder``. The files are Parquet
tables with one row for each block: the part and block number, the documents'
ids and lengths, and the coded ids. ``read_tokens`` gives the documents back,
each with its place in the whole sequence of ids. Any block can be read alone,
and a damaged one is recognised.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftboard.llm.bpe import spread
from liftboard.llm.range_coder import decode_block, encode_block
from liftboard.llm.words import NOT_SPACE, running_hash, span_hash, text_slices
from liftboard.session import run_dir, table_path

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 1
BLOCK_IDS = 1 << 20
# Room in each Python worker for known pieces of text (a power of two), and for their ids.
SLOT_BITS, KEPT_IDS = 21, 1 << 24
# Small arrays stay in the processor's cache.
ENCODED_BYTES = 1 << 18

BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, lengths array<int>, coded binary"

# Where vocabularies with this pattern end a token whatever else a text holds: between two
# ASCII characters of different kinds, and at digits. An apostrophe may belong to the letters
# after it, and a character beyond ASCII may change with the one before it.
SPLIT = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LETTER, DIGIT, APOSTROPHE, OTHER, BEYOND, WHITE = range(6)
TEXT_BORDER = 64


def _kind(byte: int) -> int:
    if not NOT_SPACE[byte]:
        return WHITE
    if byte >= 0x80:
        return BEYOND
    return LETTER if chr(byte).isalpha() else DIGIT if chr(byte).isdigit() else APOSTROPHE if byte == ord("'") else OTHER


def _splits(left: int, right: int) -> bool:
    if BEYOND in (left, right):
        return False
    return DIGIT in (left, right) or (left == LETTER) != (right == LETTER) and (left, right) != (APOSTROPHE, LETTER)


def _limits(split: bool) -> tuple[bytes, bytes]:
    """Whether a piece starts, and whether one ends, between bytes of two kinds, by 8 * left + right."""
    starts, ends = bytearray(256), bytearray(256)
    for left, right, border in product(range(6), range(6), (0, TEXT_BORDER)):
        apart = border or WHITE in (left, right) or split and _splits(left, right)
        starts[border + 8 * left + right] = bool(apart and right != WHITE)
        ends[border + 8 * left + right] = bool(apart and left != WHITE)
    return bytes(starts), bytes(ends)


KINDS = bytes(map(_kind, range(256)))


class _Pieces:
    """Ids of pieces of text, as the tokenizer gives them; no token spans two pieces.

    Pieces are words, or parts of words if the vocabulary always splits them there. They are
    known by their hashes, each of which has three slots; a piece that finds none free takes the last.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.mark = self._ids(["!"])[0]
        self.splits = SPLIT in tokenizer and len(self.mark) == 1
        self.limits = _limits(self.splits)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.places, self.sizes = np.zeros(1 << SLOT_BITS, np.int64), np.zeros(1 << SLOT_BITS, np.int64)
        # The first id is there for the ends of texts.
        self.ids, self.used = np.full(1 << 20, END_OF_TEXT, np.uint32), 1

    def spans(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all pieces of the texts."""
        kinds = np.full(len(raw) + 2, WHITE, np.uint8)
        kinds[1:-1] = np.frombuffer(raw.translate(KINDS), np.uint8)
        pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                pairs[at + 1 : at + len(token)] = 8 * LETTER + LETTER
                at = raw.find(token, at + 1)
        pairs[offsets] |= TEXT_BORDER
        starts, ends = (np.flatnonzero(np.frombuffer(pairs.tobytes().translate(x), bool)) for x in self.limits)
        return starts, ends

    def find(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids``, and how many they are."""
        if self.used > KEPT_IDS:
            self.clear()
        hashes = hashes | np.uint64(1)  # zero marks a free slot
        slots = self._slots(hashes, 0)
        new = np.flatnonzero(self.hashes[slots] != hashes)
        for turn in (1, 2):
            other = self._slots(hashes[new], turn)
            known = self.hashes[other] == hashes[new]
            slots[new[known]] = other[known]
            new = new[~known]
        places, sizes = self.places[slots], self.sizes[slots]
        if len(new):
            distinct, first, piece = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            own = self._encode([raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            places[new], sizes[new] = (x[piece] for x in own)
            self._keep(distinct, *own)
        return places, sizes

    @staticmethod
    def _slots(hashes: np.ndarray, turn: int) -> np.ndarray:
        return (hashes >> np.uint64(1 + SLOT_BITS * turn) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Append the ids of new pieces; returns where those of each begin, and how many they are."""
        places, sizes = np.empty((2, len(texts)), np.int64)
        rest = np.ones(len(texts), bool)
        if self.splits:
            # Letters are encoded as one text, which takes less time, with a mark after each piece.
            letters = [k for k, text in enumerate(texts) if text.lower().isalpha()]
            [found] = self._ids(["!".join([texts[k] for k in letters] + [""])])
            found = np.array(found, np.uint32)
            marks = np.flatnonzero(found == self.mark)
            if len(marks) == len(letters):
                begins = np.append(0, marks + 1)[:-1]
                places[letters], sizes[letters] = self._append(found) + begins, marks - begins
                rest[letters] = False
        rest = np.flatnonzero(rest)
        found = self._ids([texts[k] for k in rest.tolist()])
        sizes[rest] = np.fromiter(map(len, found), np.int64, len(found))
        places[rest] = self._append(np.fromiter(chain.from_iterable(found), np.uint32)) + np.cumsum(sizes[rest]) - sizes[rest]
        return places, sizes

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _append(self, ids: np.ndarray) -> int:
        begin, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.append(self.ids, np.empty(self.used, np.uint32))
        self.ids[begin : self.used] = ids
        return begin

    def _keep(self, hashes: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> None:
        for turn in range(3):
            slots = self._slots(hashes, turn)
            free = (self.hashes[slots] == 0) | (turn == 2)
            self.hashes[slots[free]] = hashes[free]
            kept = self.hashes[slots] == hashes
            self.places[slots[kept]], self.sizes[slots[kept]] = places[kept], sizes[kept]
            hashes, places, sizes = hashes[~kept], places[~kept], sizes[~kept]


@lru_cache(maxsize=1)
def known_pieces(tokenizer: str) -> _Pieces:
    """The pieces that this process knows; a worker's later tasks start with those of its earlier ones."""
    return _Pieces(tokenizer)


def encode_texts(data: np.ndarray, offsets: np.ndarray, pieces: _Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of UTF-8 texts laid end to end, END_OF_TEXT after each, and the number of ids of each text."""
    raw = data.tobytes()
    starts, ends = pieces.spans(raw, offsets)
    places, sizes = pieces.find(raw, starts, ends, span_hash(running_hash(data), starts, ends))
    # One more piece, of one id, stands for the end of each text.
    after = np.searchsorted(starts, offsets[1:])
    places, sizes = np.insert(places, after, 0), np.insert(sizes, after, 1)
    limits = np.append(0, np.cumsum(sizes)[after + np.arange(len(after))])
    return pieces.ids[spread(places, sizes)], np.diff(limits)


def write_tokens(documents: DataFrame, vocabulary: str, path: str) -> None:
    """Encode ``documents`` (doc_id, text) in the order of their ids and write them to ``path``.

    Null ids come first; a null or empty text has END_OF_TEXT alone.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, block = known_pieces(shared.value), TaskContext.get().partitionId(), 0
        docs, lengths, ids, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            columns = {
                "part": pa.array([part], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "n_ids": pa.array([size], pa.int64()),
                "doc_ids": pa.array([[x for own in docs for x in own]], pa.list_(pa.int64())),
                "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int32())),
                "coded": pa.array([encode_block(np.concatenate(ids))], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
                own, n = encode_texts(data, offsets, pieces)
                docs.append(batch.column("doc_id").slice(row, len(n)).to_pylist())
                lengths.append(n)
                ids.append(own)
                size += len(own)
                if size >= BLOCK_IDS:
                    yield packed()
                    docs, lengths, ids, size, block = [], [], [], 0, block + 1
        if size:
            yield packed()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (the number of ids before the document) and ids, packed as little-endian 32-bit integers."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # There is one total for each part, and one part for each task that wrote.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inner"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("before") + F.col("inner")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, docs, lengths, coded = (batch.column(k)[row] for k in ("start", "doc_ids", "lengths", "coded"))
                ids, ends = decode_block(coded.as_py()), np.cumsum(np.asarray(lengths.values))
                limits = np.append(0, 4 * ends).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(limits), pa.py_buffer(ids)])
                begin = pa.array(start.as_py() + np.append(0, ends[:-1]), pa.int64())
                yield pa.RecordBatch.from_arrays([docs.values, begin, packed], names=["doc_id", "start", "ids"])

    coded = blocks.select("part", "block", "doc_ids", "lengths", "coded").join(starts, ["part", "block"])
    return coded.mapInArrow(run, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from the files written of all documents.

    ``tokenizers`` is the folder of vocabulary files, by default $TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = os.path.join(run_dir(spark, "token_files"), "blocks")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), vocabulary, path)
    tokens = read_tokens(spark, path)
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
