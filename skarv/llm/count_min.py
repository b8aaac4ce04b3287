"""A count-min sketch that tells which keys may occur more than once.

Each task counts its keys in two rows of hashed cells and hands over only the
cells it touched, two bytes each, cut into blocks of 65,536 cells.  Merging
adds the counts of a block from all tasks; it streams, so a task holds its
blocks and nothing else.  One bit per cell, "counted twice or more", is kept.

A cell never counts too little, so a repeated key is always found.  The size is
fixed by ``cells_log2``: 2**28 bits are 32 MB, and far less when sent or stored
while few keys repeat.  On a corpus that outgrows it, more single keys pass as
repeated, and callers, which count exactly whatever passes, do more work for the
same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skarv.llm.text_arrays import mix64

BLOCK = 1 << 16
CELLS_LOG2 = 28
MERGE_TASKS = 32


def _cells(keys: np.ndarray, cells_log2: int) -> tuple[np.ndarray, np.ndarray]:
    half = np.uint64(1 << (cells_log2 - 1))
    first = keys & (half - np.uint64(1))
    second = mix64(keys ^ np.uint64(0x9E3779B97F4A7C15)) & (half - np.uint64(1))
    return first, second + half


class Sketch:
    """Merged cells; ``repeated(keys)`` is true for every key counted twice, and for few others."""

    def __init__(self, bits: np.ndarray, cells_log2: int):
        self.bits = bits
        self.cells_log2 = cells_log2

    def __getstate__(self) -> tuple:
        """A sketch with few bits travels as its bytes that aren't 0, with their places."""
        at = np.flatnonzero(self.bits).astype(np.uint32)
        sparse = at.nbytes + len(at) < len(self.bits)
        return self.cells_log2, at if sparse else None, self.bits[at] if sparse else self.bits

    def __setstate__(self, state: tuple) -> None:
        self.cells_log2, at, self.bits = state
        if at is not None:
            found, self.bits = self.bits, np.zeros((1 << self.cells_log2) // 8, dtype=np.uint8)
            self.bits[at] = found

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for cells in _cells(keys, self.cells_log2):
            found &= (self.bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def members(column: pa.Array) -> np.ndarray:
    """Keys that shall all pass as repeated: each of a column's values twice."""
    keys = np.asarray(column).view(np.uint64)
    return np.r_[keys, keys]


def repeated_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  cells_log2: int = CELLS_LOG2) -> Sketch:
    """Count the ``uint64`` keys that ``keys_of`` finds in each batch of ``rows``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            cells = np.sort(np.concatenate([c for keys in held for c in _cells(keys, cells_log2)]))
            # A third sight of a cell in this task adds nothing to "twice or more".
            third = np.zeros(len(cells), dtype=bool)
            third[2:] = cells[2:] == cells[:-2]
            cells = cells[~third]
            block = (cells // np.uint64(BLOCK)).astype(np.int32)
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            low = (cells % np.uint64(BLOCK)).astype("<u2").tobytes()
            ends = np.r_[starts[1:], len(cells)]
            return pa.RecordBatch.from_pydict({
                "block": pa.array(block[starts], pa.int32()),
                "cells": pa.array([low[2 * a: 2 * b] for a, b in zip(starts, ends)], pa.binary())})

        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= 1 << 18:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if block not in blocks:
                    blocks[block] = np.zeros(BLOCK, dtype=np.uint8)
                counts, own = blocks[block], np.frombuffer(cells.as_buffer(), "<u2")
                counts[own] = np.minimum(counts[own] + 1, 2)
                counts[own[1:][own[1:] == own[:-1]]] = 2  # sorted, so equal cells are neighbours
        for block, counts in blocks.items():
            if (counts == 2).any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block], pa.int32()),
                    "cells": pa.array([np.packbits(counts == 2, bitorder="little").tobytes()], pa.binary())})

    schema = "block int, cells binary"
    merged = rows.mapInArrow(count, schema).repartition(MERGE_TASKS, "block").mapInArrow(merge, schema).toArrow()
    bits = np.zeros((1 << cells_log2) // 8, dtype=np.uint8)
    for block, cells in zip(merged.column("block").to_pylist(), merged.column("cells").to_pylist()):
        bits[block * BLOCK // 8: (block + 1) * BLOCK // 8] = np.frombuffer(cells, np.uint8)
    return Sketch(bits, cells_log2)
