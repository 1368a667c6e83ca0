"""Byte-level BPE: texts to token ids with byte offsets, and back.

Pre-tokens are located by ``pretokens``; each distinct one is merged pair by
pair once and kept in a bounded cache. A token's offset is the number of bytes
before it, so any run of ids can be traced to its place in the text, and a
byte range of a text can be decoded alone. The vocabulary is a rank file with
one base64 token and its rank a line. It is read where the job starts and sent
to the workers, a fixed size.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftboard.llm.pretokens import pretoken_starts
from liftboard.llm.words import running_hash, span_hash, text_slices
from liftboard.session import table_path

VOCABULARY = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 1 << 19
# Longer pre-tokens, in bytes, are merged one by one, in time that hardly grows faster than they do.
SHORT = 48
NO_PAIR = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: its bytes, joined again and again at the leftmost pair of lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    end = len(piece)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    pairs = [(ranks[p], k, k + 2) for k in range(end - 1) if (p := piece[k : k + 2]) in ranks]
    heapify(pairs)
    while pairs:
        _, k, stop = heappop(pairs)
        middle = after[k]
        if middle < 0 or middle >= end or after[middle] != stop:
            continue  # one of the two has been joined to another since
        after[k], after[middle] = stop, -1
        if stop < end:
            before[stop] = k
            if (p := piece[k : after[stop]]) in ranks:
                heappush(pairs, (ranks[p], k, after[stop]))
        if (left := before[k]) >= 0 and (p := piece[left:stop]) in ranks:
            heappush(pairs, (ranks[p], left, stop))
    ids, k = [], 0
    while k < end:
        ids.append(ranks[piece[k : after[k]]])
        k = after[k]
    return ids


class _Pieces(dict):
    """Ids of pre-tokens as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([x])] for x in range(256)])
        pairs = sorted(
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        )
        self.pairs, self.joined = np.array(pairs).T.copy()

    def find(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece; pieces that are not known yet are merged together."""
        new = [p for p in pieces if p not in self]
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = pieces
        short = [p for p in new if len(p) <= SHORT]
        ids, sizes = self.merge_side_by_side(short)
        raw, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.update(zip(short, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        self.update((p, array("i", merge_pairs(p, self.ranks)).tobytes()) for p in new if len(p) > SHORT)
        return [self[p] for p in pieces]

    def merge_side_by_side(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """What merge_pairs gives for each piece, by joining one pair of every piece at a time."""
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = self._ranks(ids, piece, np.arange(len(ids)))
        done = [(piece[:0], ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            open_pieces = best < NO_PAIR << 32
            at = best[open_pieces] & 0xFFFFFFFF
            ids[at] = ranks[at]
            going = np.repeat(open_pieces, np.diff(np.append(starts, len(ids))))
            done.append((piece[~going], ids[~going]))
            going[at + 1] = False
            place = np.cumsum(going) - 1
            ids, piece, ranks, at = ids[going], piece[going], ranks[going], place[at]
            for k in (at, at[at > 0] - 1):
                ranks[k] = self._ranks(ids, piece, k)
        piece, ids = map(np.concatenate, zip(*done))
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))

    def _ranks(self, ids: np.ndarray, piece: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of the places ``at``."""
        after = np.minimum(at + 1, len(ids) - 1)
        pair = ids[at] << 32 | ids[after]
        k = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[k] == pair) & (piece[at] == piece[after]) & (after > at), self.joined[k], NO_PAIR)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[0], starts[0] + 1 and so on for sizes[0] places, then those from starts[1] on."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_texts(data: np.ndarray, offsets: np.ndarray, pieces: _Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all tokens of UTF-8 texts laid end to end, and the number of tokens before each text and in all."""
    raw = data.tobytes()
    characters = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    starts = characters[pretoken_starts(points, np.searchsorted(characters, offsets[:-1]))]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    # Each distinct pre-token is looked up once.
    _, first, piece = np.unique(span_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
    found = pieces.find([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    ids = np.frombuffer(b"".join(found), np.int32)
    tokens = sizes[piece]
    before = np.append(0, np.cumsum(tokens))[np.searchsorted(starts, offsets)]
    return ids[spread((np.cumsum(sizes) - sizes)[piece], tokens)], before


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids and byte offsets of the tokens of each text.

    There is one row per input row; a null or empty text has no tokens.
    Strings that name special tokens are ordinary text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _Pieces(shared.value)
        lengths = np.zeros(max(shared.value.values()) + 1, np.int32)
        for token, rank in shared.value.items():
            lengths[rank] = len(token)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                ids, limits = encode_texts(data, offsets, pieces)
                places = np.cumsum(lengths[ids]) - lengths[ids] - np.repeat(offsets[:-1], np.diff(limits))
                limits = pa.array(limits, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(offsets) - 1),
                        pa.ListArray.from_arrays(limits, ids),
                        pa.ListArray.from_arrays(limits, places.astype(np.int32)),
                    ],
                    names=["doc_id", "ids", "offsets"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with column ``decoded``, the bytes that ``ids`` stand for; null ids give none.

    Runs of ids need not be whole texts, so the bytes need not be whole characters.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sorted((rank, token) for token, rank in shared.value.items())
        lengths = np.zeros(vocabulary[-1][0] + 1, np.int64)
        lengths[[rank for rank, _ in vocabulary]] = [len(token) for _, token in vocabulary]
        starts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(t for _, t in vocabulary), np.uint8)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                lists = batch.column("ids")
                ids = np.asarray(lists.flatten())
                limits = np.append(0, np.cumsum(np.asarray(pc.fill_null(pc.list_value_length(lists), 0))))
                ends = np.append(0, np.cumsum(lengths[ids]))[limits].astype(np.int32)
                decoded = letters[spread(starts[ids], lengths[ids])]
                column = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(decoded)])
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "decoded"])

    # A column of that name is replaced.
    return tokens.drop("decoded").mapInArrow(run, tokens.drop("decoded").schema.add("decoded", "binary"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them.

    ``tokenizers`` is the folder of vocabulary files, by default $TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = encode(spark.read.parquet(table_path(folder, "documents")), vocabulary).drop("offsets")
    return decode(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
