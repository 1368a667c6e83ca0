"""Words of UTF-8 texts found and hashed a batch at a time.

The word classes used here are unions of byte values, because every byte of a
non-ASCII character is at least 0x80. Word limits are therefore found on the
raw Arrow buffers, without decoding, and each word gets a 64-bit hash from one
running sum over the bytes. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in runs of whole texts of about this many bytes, so that
# temporary arrays stay small whatever the batch holds.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Digits, lower-case ASCII letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

# Everything but the space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[0x20] = NOT_SPACE[0x09:0x0E] = False


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: (first row, their bytes, offsets of the texts in them)."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
    """Starts and ends of all words, and the number of words before each text and in all.

    A word is a longest run of ``word_bytes`` within one text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins[cuts] = stops[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any span of the bytes ``data``."""
    return running_sums(_BYTE_VALUES[data])


def running_sums(values: np.ndarray) -> np.ndarray:
    """As ``running_hash``, for spans of any 64-bit values, such as the hashes of words."""
    global _powers, _inverses
    if len(_powers) <= len(values):
        size = max(SLICE_BYTES, len(values)) + 1
        _powers, _inverses = (
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, x, np.uint64))])
            for x in (_BASE, _BASE_INVERSE)
        )
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal bytes have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def word_hashes(column: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the number of words before each text and in all."""
    hashes, counts, total = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, data, offsets in text_slices(column):
        data = LOWER[data] if lower else data
        starts, ends, before = word_spans(data, offsets, word_bytes)
        hashes.append(span_hash(running_hash(data), starts, ends))
        counts.append(before[1:] + total)
        total += len(starts)
    return np.concatenate(hashes), np.concatenate(counts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, in order."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)
