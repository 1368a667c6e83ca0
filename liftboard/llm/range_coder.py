"""A range coder for token ids that mixes predictions from the two ids before.

Three models predict each id: the id that last followed the same two ids, the
one that last followed the same single id, and the frequencies of all ids so
far. How much each is trusted follows from how often it was right in the same
situation. Everything adapts while coding, and the decoder adapts alike.

A block's ids are laid out in lanes, consecutive runs that are coded side by
side, one id of each lane at a time, with shared models. That makes every step
an array operation. Models start afresh in each block, so blocks are read
independently of each other.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 4096
LANE_IDS = 64
# An id has a chance of CHANCES / 2**28: a choice between the models, then a place in the frequencies.
CHOICE_BITS, PLACE_BITS = 8, 20
MOST_IDS = 1 << 19
PAIR_BITS = 18
SURE = 3
# How sure a guess is stands in the bits above its id.
SURE_BITS = 20
ONCE = 1 << SURE_BITS

_HEADER = struct.Struct("<IIIII")
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


class _Models:
    """The models' state, and the chances that follow from it for the next id of every lane."""

    def __init__(self, lanes: int, size: int):
        self.size = size
        self.one = self.two = np.zeros(lanes, np.int64)
        # The id that came last, or MOST_IDS, and how sure it is.
        self.after_two, self.after_one = np.full(1 << PAIR_BITS, MOST_IDS), np.full(size, MOST_IDS)
        self.choices = np.ones((2 * (SURE + 1) ** 2, 3))
        self.counts, self.fresh, self.step = np.zeros(size), [], 0
        self._spread()

    def _spread(self) -> None:
        """Give each id a stretch of places as long as it is frequent, and at least one."""
        room = (1 << PLACE_BITS) - self.size
        stretch = 1 + (self.counts * (room / max(1.0, self.counts.sum()))).astype(np.int64)
        stretch[0] += (1 << PLACE_BITS) - stretch.sum()
        # The last entry, all places, is for ids that a model guessed.
        self.stretch, self.begin = np.append(stretch, 1 << PLACE_BITS), np.append(np.cumsum(stretch) - stretch, 0)
        self.owner = None

    def predict(self) -> None:
        self.pair = (self.two * 0x9E3779B1 + self.one * 0x85EBCA6B >> 7) & ((1 << PAIR_BITS) - 1)
        self.last_two, self.last_one = self.after_two[self.pair], self.after_one[self.one]
        self.guess_two, self.guess_one = self.last_two & (ONCE - 1), self.last_one & (ONCE - 1)
        case = ((self.last_two >> SURE_BITS) * (SURE + 1) + (self.last_one >> SURE_BITS)) * 2 + (self.guess_two == self.guess_one)
        self.case = case * 3
        whole = 1 << CHOICE_BITS
        part = np.empty(self.choices.shape, np.int64)
        part[:, :2] = 1 + (self.choices[:, :2] * ((whole - 3) / self.choices.sum(axis=1, keepdims=True))).astype(np.int64)
        part[:, 2] = whole - part[:, 0] - part[:, 1]
        self.parts, self.part_begins = part.ravel(), (np.cumsum(part, axis=1) - part << PLACE_BITS).ravel()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' chances begin, and how large they are."""
        self.wrong_two, self.wrong_one = ids != self.guess_two, ids != self.guess_one
        rest = self.wrong_two & self.wrong_one
        self.choice = self.case + (self.wrong_two.view(np.uint8) + rest.view(np.uint8))
        part, place = self.parts[self.choice], np.where(rest, ids, self.size)
        begin = self.part_begins[self.choice] + part * self.begin[place]
        return begin.view(np.uint64), (part * self.stretch[place]).view(np.uint64)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose chances lie at ``at``."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.size), self.stretch[:-1])
        at, begin = at.view(np.int64), self.part_begins[self.case + 2]
        ids = np.where(at < self.part_begins[self.case + 1], self.guess_two, self.guess_one)
        rest = np.flatnonzero(at >= begin)
        ids[rest] = self.owner[(at[rest] - begin[rest]) // self.parts[self.case[rest] + 2]]
        return ids

    def learn(self, ids: np.ndarray) -> None:
        self.choices += np.bincount(self.choice, minlength=self.choices.size).reshape(self.choices.shape)
        surest = ids + SURE * ONCE
        self.after_two[self.pair] = np.where(self.wrong_two, ids, np.minimum(self.last_two + ONCE, surest))
        self.after_one[self.one] = np.where(self.wrong_one, ids, np.minimum(self.last_one + ONCE, surest))
        self.two, self.one = self.one, ids
        self.fresh.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0:  # after 1, 2, 4, 8 ... ids of each lane
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=self.size)
            self.fresh = []
            self._spread()


def _narrow(low: np.ndarray, width: np.ndarray, begin: np.ndarray, size: np.ndarray):
    """The interval's part for an id, and the lanes where its first 32 bits are settled."""
    unit = width >> np.uint64(CHOICE_BITS + PLACE_BITS)
    low, width = low + unit * begin, unit * size
    settled = np.flatnonzero(width <= _LOW)
    left = (_LOW - (low[settled] & _LOW)) + np.uint64(1)
    # An interval across a border of the first 32 bits keeps the part before it.
    width[settled] = np.minimum(width[settled], left)
    return low, width, settled


def encode_block(ids: np.ndarray) -> bytes:
    """A block of ids from 0 up to MOST_IDS, with checksums of the ids and of the block."""
    ids = np.ascontiguousarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < MOST_IDS:
        raise ValueError(f"ids must be from 0 to {MOST_IDS - 1}")
    lanes = max(1, min(LANES, len(ids) // LANE_IDS))
    steps = -(-len(ids) // lanes)
    size = int(ids.max()) + 1 if len(ids) else 1
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    models = _Models(lanes, size)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    lane, words = [], []
    for row in grid:
        models.predict()
        low, width, settled = _narrow(low, width, *models.interval(row))
        lane.append(settled)
        words.append((low[settled] >> _WORD).astype(np.uint32))
        low[settled] <<= _WORD
        width[settled] <<= _WORD
        models.learn(row)
    every = np.arange(lanes)
    lane += [every, every]
    words += [(low >> _WORD).astype(np.uint32), (low & _LOW).astype(np.uint32)]
    lane, words = np.concatenate(lane), np.concatenate(words)
    body = np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + words[np.argsort(lane, kind="stable")].astype("<u4").tobytes()
    head = _HEADER.pack(len(ids), lanes, size, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body))
    return head + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it was damaged."""
    n, lanes, size, ids_sum, body_sum = _HEADER.unpack_from(block)
    if zlib.crc32(block[_HEADER.size :]) != body_sum:
        raise ValueError("damaged block of token ids")
    words = np.frombuffer(block, "<u4", offset=_HEADER.size).astype(np.uint64)
    ends = np.cumsum(words[:lanes]).astype(np.int64)
    words, at = words[lanes:], np.append(0, ends[:-1])
    models = _Models(lanes, size)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = words[at] << _WORD | words[at + 1]
    at += 2
    grid = np.zeros((-(-n // lanes), lanes), np.int64)
    for row in grid:
        models.predict()
        row[:] = models.find((code - low) // (width >> np.uint64(CHOICE_BITS + PLACE_BITS)))
        low, width, settled = _narrow(low, width, *models.interval(row))
        low[settled] <<= _WORD
        width[settled] <<= _WORD
        code[settled] = code[settled] << _WORD | words[at[settled]]
        at[settled] += 1
        models.learn(row)
    ids = np.ascontiguousarray(grid.T).ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_sum:
        raise ValueError("damaged block of token ids")
    return ids
