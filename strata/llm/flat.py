"""The texts of an Arrow batch as one flat byte buffer.

Finding words and hashing them over a whole buffer with numpy costs a few
nanoseconds per byte, where a Python loop over words costs hundreds. Offsets
are byte offsets into UTF-8, so a byte class (below 0x80 listed, above it part
of a multi-byte character) is enough to tell words from gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE = 10
# Bytes of one block of work: large enough to amortise numpy's call overhead,
# small enough that the eight-byte arrays over it stay modest.
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 1024

# Everything but blank, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Digits, small letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SLOTS = 1 << 20
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them."""
    table = _powers.get(name)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[name] = np.cumprod(steps)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Hashes of spans of one array, each in constant time, from prefix sums."""

    def __init__(self, values: np.ndarray):
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        terms = values.astype(np.uint64) + np.uint64(1)
        terms *= _power_table("up", _BASE, len(values) + 1)[:len(values)]
        np.cumsum(terms, out=self.prefix[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_table("down", pow(_BASE, -1, 1 << 64), len(self.prefix))
        return mix((self.prefix[ends] - self.prefix[starts]) * down[starts])


class Lookup:
    """Positions of 64-bit hashes in a sorted set, most misses settled by a bit table."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(_SLOTS, bool)
        self.table[self.keys & np.uint64(_SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where `hashes` are in the set: places in `hashes`, and in the keys."""
        maybe = np.flatnonzero(self.table[hashes & np.uint64(_SLOTS - 1)])
        if not len(self.keys):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        true = self.keys[at] == hashes[maybe]
        return maybe[true], at[true]


class Texts:
    """Texts laid end to end, each followed by one line feed; NULL is empty.

    `bounds[i]` is where text i starts; it ends one byte before `bounds[i + 1]`.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        ended = pc.binary_join_element_wise(
            column, *(pa.scalar(x, pa.large_string()) for x in ("", "\n"))).cast(pa.large_binary())
        self.size = len(ended)
        _, offsets, data = ended.buffers()
        bounds = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + self.size + 1]
        self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        if lower:
            self.data = LOWER[self.data]

    def words(self, kind: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin in them."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        inside[1:] = kind[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines, and where each text's lines begin in them."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])[:len(ends)]
        return starts, ends, np.searchsorted(starts, self.bounds)

    def slice(self, start: int, end: int) -> bytes:
        return self.data[start:end].tobytes()


def blocks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """Cut a column into runs of rows: about BLOCK_BYTES (or one longer text), BLOCK_ROWS at most."""
    for a, b, rows in _rows_by_size(column):
        yield a, b, Texts(rows, lower)


def _rows_by_size(column: pa.Array) -> Iterator[tuple[int, int, pa.Array]]:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes.astype(np.int64) + 1) // BLOCK_BYTES
    cuts = sorted({*range(0, len(column), BLOCK_ROWS), *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(column)})
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield a, b, column.slice(a, b - a)


def pieces(column: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = False,
           after: int = 0) -> Iterator[tuple[int, Texts, int]]:
    """Like `blocks`, but a text beyond BLOCK_BYTES comes in pieces, cut behind a word.

    Yields the first row, the texts, and how many of their bytes are new. Beyond
    those stand the next `after` words, so that whatever begins in the new part and
    is that much longer is whole.
    """
    for first, _, rows in _rows_by_size(column):
        if len(rows) > 1 or (rows.nbytes or 0) <= 2 * BLOCK_BYTES:
            texts = Texts(rows, lower)
            yield first, texts, len(texts.data)
            continue
        data = np.frombuffer(rows.cast(pa.large_binary())[0].as_buffer(), np.uint8)
        start = 0
        while start < len(data):
            end = _word_end(data, kind, start + BLOCK_BYTES, 1)
            part = data[start:_word_end(data, kind, end, after) if after else end]
            yield first, Texts(pa.array([part.tobytes()], pa.large_binary()).cast(pa.large_string()), lower), end - start
            start = end


def _word_end(data: np.ndarray, kind: np.ndarray, start: int, number: int) -> int:
    """Where the `number`-th word that ends behind `start` does, or the end of the data."""
    size = 1 << 16
    while start + size // 2 < len(data):
        inside = kind[data[start:start + size]]
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        if len(ends) >= number:
            return start + int(ends[number - 1]) + 1
        size *= 2
    return len(data)


def per_text(counts_at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `counts_at` over each text's run, given where the runs begin."""
    prefix = np.concatenate([[0], np.cumsum(counts_at)])
    return prefix[bounds[1:]] - prefix[bounds[:-1]]


def owners(bounds: np.ndarray) -> np.ndarray:
    """For every element of the runs, the number of the text it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
