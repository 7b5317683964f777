"""Adaptive context-mixing coder for token ids.

A stream of ids is cut into blocks that advance together, one id per step, as numpy arrays, and
learn from each other. The chance of an id mixes three predictions: the id that last followed the
same two ids (order 2), the one that last followed the same one (order 1), and how often each id
occurs in the whole stream (order 0), a table stored once in front. How much the first two count
is learned from how often they were right.

The blocks share one sequence of coded words (asymmetric numeral systems: coded backwards, so
that it is decoded forwards), and each has a checksum. The model uses whole numbers only, so that
every machine decodes what any other has coded.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 256
PAIRS = 1 << 16  # slots for followers of two ids
ID_BITS = 20  # chances of order 0 are parts of 2 ** 20
MIX_BITS = 10  # and what orders 2, 1 and 0 get are parts of 2 ** 10
TOTAL_BITS = np.uint64(ID_BITS + MIX_BITS)
WORD = np.uint64(32)
LEAST_STATE = np.uint64(1 << 31)


class Model:
    """The chances of the next id in each block, learned from all blocks."""

    def __init__(self, blocks: int, counts: np.ndarray):
        self.starts = cumulative(counts)
        self.sizes = np.diff(self.starts)
        # Per context: 4 * follower + how often in a row it was right, up to 3.
        self.notes = np.zeros(PAIRS, np.int64), np.zeros(1 << 16, np.int64)
        # By how far both notes are trusted and whether they agree: how often none, order 1, order 2 or both were right.
        self.outcomes = np.ones((32, 4), np.int64) * [16, 1, 1, 0]
        self.last = self.last_but_one = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """What orders 2 and 1 expect in each block, and where their parts of all chances end."""
        self.at = (self.last * 40503 + self.last_but_one * 60493 >> 5) & (PAIRS - 1), self.last
        self.found = second, first = [notes[at] for notes, at in zip(self.notes, self.at)]
        self.second, self.first = second >> 2, first >> 2
        self.kind = (self.second == self.first) * 16 + ((second & 3) * 4 + (first & 3))
        _, only_first, only_second, both = self.outcomes.T
        ends = np.array([only_second + both, only_first + only_second + both]) * ((1 << MIX_BITS) - 4) // self.outcomes.sum(1) + [[1], [2]]
        self.second_end, self.first_end = [end[self.kind] for end in ends << ID_BITS]
        self.rest = ((1 << MIX_BITS) - ends[1])[self.kind]

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the ids that came; where their parts of all chances started, and how many they were."""
        is_second, is_first = ids == self.second, ids == self.first
        start = np.where(is_first, self.second_end, self.starts[ids] * self.rest + self.first_end)
        size = np.where(is_first, self.first_end - self.second_end, self.sizes[ids] * self.rest)
        start, size = np.where(is_second, 0, start), np.where(is_second, self.second_end, size)
        fresh = ids * 4 + 1
        for notes, at, found, right in zip(self.notes, self.at, self.found, (is_second, is_first)):
            notes[at] = np.where(right, np.minimum(found + 1, found | 3), fresh)
        outcome = is_second.view(np.int8) * 2 + is_first.view(np.int8)
        self.outcomes += np.bincount(self.kind * 4 + outcome, minlength=128).reshape(32, 4)
        self.last_but_one, self.last = self.last, ids
        return start, size


def cumulative(counts: np.ndarray) -> np.ndarray:
    """Where each id's parts start, from how often the ids occur; the last entry is the total."""
    present = counts > 0
    parts = present + counts * ((1 << ID_BITS) - int(present.sum())) // int(counts.sum())
    parts[counts.argmax()] += (1 << ID_BITS) - int(parts.sum())
    return np.append(0, np.cumsum(parts))


def _blocks(n: int) -> tuple[int, int]:
    length = min(n, BLOCK)
    return -(-n // length), length


def encode(ids: np.ndarray) -> bytes:
    """Code ids below 65,536; the last block is filled up with zeros."""
    if not len(ids):
        return struct.pack("<II", 0, 0)
    blocks, length = _blocks(len(ids))
    table = np.zeros((blocks, length), np.uint16)
    table.flat[:len(ids)] = ids
    counts = np.bincount(table.ravel(), minlength=1 << 16)
    model, shares = Model(blocks, counts), np.empty((length, 2, blocks), np.uint32)
    for step, now in enumerate(np.ascontiguousarray(table.T)):
        model.predict()
        shares[step] = model.learn(now.astype(np.int64))
    state, words = np.full(blocks, LEAST_STATE), []
    for start, size in map(np.uint64, shares[::-1]):
        rows = np.flatnonzero(state >> np.uint64(33) >= size)
        full = state[rows]
        words.append(full.astype("<u4"))
        state[rows] = full >> WORD
        whole = state // size
        state += (whole << TOTAL_BITS) - whole * size + start
    sums = [zlib.crc32(block) for block in table.astype("<u2")]
    often = zlib.compress(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())
    return b"".join([struct.pack("<II", len(ids), len(often)), often, np.array(sums, "<u4").tobytes(),
                     state.astype("<u8").tobytes(), *reversed(words)])


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given; an error names the block if it was damaged."""
    n, often = struct.unpack_from("<II", data)
    if not n:
        return np.zeros(0, np.uint16)
    blocks, length = _blocks(n)
    counts = np.frombuffer(zlib.decompress(data[8:8 + often]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    model = Model(blocks, counts.astype(np.int64))
    id_at = np.repeat(np.arange(1 << 16, dtype=np.uint16), model.sizes)
    sums = np.frombuffer(data, "<u4", blocks, 8 + often).tolist()
    state = np.frombuffer(data, "<u8", blocks, 8 + often + 4 * blocks).astype(np.uint64)
    words, at = np.frombuffer(data, "<u4", offset=8 + often + 12 * blocks), 0
    table = np.zeros((length, blocks), np.uint16)
    for step in range(length):
        model.predict()
        part = (state & np.uint64((1 << ID_BITS + MIX_BITS) - 1)).view(np.int64)
        # Both numbers are small enough for the quotient's whole part to be exact.
        now = id_at.take(((part - model.first_end) / model.rest).astype(np.int64), mode="clip")
        now = np.where(part < model.second_end, model.second, np.where(part < model.first_end, model.first, now))
        start, size = model.learn(now)
        state = (state >> TOTAL_BITS) * size.view(np.uint64) + (part - start).view(np.uint64)
        rows = np.flatnonzero(state < LEAST_STATE)
        more = words[at:at + len(rows)]
        at += len(rows)
        if len(more) < len(rows):
            raise ValueError(f"one of {blocks} blocks is damaged")
        state[rows] = state[rows] << WORD | more
        table[step] = now
    table = np.ascontiguousarray(table.T)
    for i, block in enumerate(table.astype("<u2")):
        if zlib.crc32(block) != sums[i] or state[i] != LEAST_STATE:  # where coding began
            raise ValueError(f"block {i} of {blocks} is damaged")
    return table.reshape(-1)[:n]
