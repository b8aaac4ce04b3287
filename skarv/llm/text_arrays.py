"""Texts as NumPy arrays: slices of an Arrow column, words, and rolling hashes.

Tasks receive texts in Arrow batches.  Everything here works on the bytes of a
whole slice of such a batch at once, so no Python code runs per word or byte.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

SLICE_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Polynomial hashes, modulo 2**64, of all ranges of a sequence of values.

    A prefix sum is kept over ``value[i] * base**i``; the hash of a range is
    the difference of two prefix sums times ``base**-start``, so it depends on
    the values of the range alone.
    """

    def __init__(self, seed: int):
        self.base = int(mix64(np.array([seed]))[0]) | 1
        self.inverse = pow(self.base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, 1 << 16)
            for name, base in (("powers", self.base), ("inverses", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        self._reach(len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return sums

    def ranges(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64((prefix[end] - prefix[start]) * self.inverses[start])


BYTE_VALUES = mix64(np.arange(1, 257))
WORD_HASH = RollingHash(1)


def binary_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one array of byte strings without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most`` bytes.

    Yields the first row, the bytes of the run, and where each of its texts
    starts in them, followed by their total length.  A longer text makes a run
    of its own, never cut.
    """
    column = binary_column(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, data[bounds[row]: bounds[last]], bounds[row: last + 1] - bounds[row]
        row = last


def words(data: np.ndarray, bounds: np.ndarray,
          parts: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in bytes, and each text's first word.

    The third array has one entry more than there are texts: text ``i`` owns
    the words from entry ``i`` up to entry ``i + 1``.  ``parts`` tells for each
    byte value whether it parts words.
    """
    n = len(data)
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    gap = np.ones(n + 2, dtype=bool)
    gap[1:-1] = parts[data]
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & (edge[:-1] | gap[:-2]))
    ends = np.flatnonzero(inside & (edge[1:] | gap[2:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts at these places, as one Arrow column."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    flat = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat)]).cast(pa.large_string())


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return WORD_HASH.ranges(WORD_HASH.prefix(BYTE_VALUES[data]), starts, ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width`` neighbours."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])
