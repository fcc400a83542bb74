"""Entropy coding of token ids: a static range asymmetric numeral system.

One frequency table, shared by all blocks, gives frequent ids short codes.  A block's ids
are dealt out to lanes that are coded side by side, and the lanes' states are noted every
few steps, so that reading can start at each of these checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TABLE_BITS = 20
_U, _LOW = np.uint64, np.uint64(1 << 31)
_TABLE, _WORD = np.uint64(TABLE_BITS), np.uint64(32)


@dataclass
class FrequencyTable:
    """Frequencies of the ids 0 to n-1 that sum to 2 ** TABLE_BITS; unused ids have 0."""

    frequency: np.ndarray

    def __post_init__(self):
        self.frequency = self.frequency.astype(_U)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(_U)
        self.id_at = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        size, total = 1 << TABLE_BITS, max(1, int(counts.sum()))
        shared = np.where(counts > 0, np.maximum(1, (counts.astype(float) * size / total).astype(np.int64)), 0)
        if not shared.any():
            shared = np.append(shared[:-1], 1)
        surplus = int(shared.sum()) - size
        for i in np.argsort(-shared, kind="stable") if surplus > 0 else ():  # rare ids were rounded up
            given = min(surplus, int(shared[i]) // 2)
            shared[i] -= given
            surplus -= given
            if not surplus:
                break
        shared[np.argmax(shared)] += size - int(shared.sum())
        return cls(shared)


@dataclass
class Block:
    """Coded ids: ``words`` in reading order; states and word offsets of each checkpoint."""

    n: int
    lanes: int
    every: int
    states: np.ndarray
    offsets: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, table: FrequencyTable, lanes: int = 512, every: int = 256) -> Block:
    """Code ids that all have a frequency; few ids use fewer lanes."""
    lanes = max(1, min(lanes, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    grid = np.full(steps * lanes, int(np.argmax(table.frequency)), np.int64)
    grid[: len(ids)] = ids
    frequency, start = table.frequency[grid].reshape(steps, lanes), table.start[grid].reshape(steps, lanes)
    limit = frequency << _U(63 - TABLE_BITS)
    x, chunks, states, written = np.full(lanes, _LOW), [], [], []
    count = 0
    for t in range(steps - 1, -1, -1):
        full = x >= limit[t]
        if full.any():
            chunks.append(x[full].astype(np.uint32))
            count += len(chunks[-1])
            x = np.where(full, x >> _WORD, x)
        high = x // frequency[t]
        x = (high << _TABLE) + (x - high * frequency[t]) + start[t]
        if t % every == 0:
            states.append(x)
            written.append(count)
    words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
    return Block(len(ids), lanes, every, np.array(states[::-1], _U).reshape(-1, lanes),
                 count - np.array(written[::-1], np.int64), words)


def decode(block: Block, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the checkpoints ``first`` to ``last`` - 1, by default the whole block."""
    steps = -(-block.n // block.lanes)
    begin, end = first * block.every, steps if last is None else min(steps, last * block.every)
    out = np.zeros((max(0, end - begin), block.lanes), np.uint32)
    if not len(out):
        return out.ravel()
    x, at = block.states[first].copy(), int(block.offsets[first])
    for t in range(len(out)):
        slot = x & _U((1 << TABLE_BITS) - 1)
        own = out[t] = table.id_at[slot]
        x = table.frequency[own] * (x >> _TABLE) + slot - table.start[own]
        short = np.flatnonzero(x < _LOW)
        if len(short):
            x[short] = x[short] << _WORD | block.words[at : at + len(short)]
            at += len(short)
    return out.ravel()[: block.n - begin * block.lanes]
