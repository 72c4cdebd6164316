"""Words of Arrow text columns as 64-bit hashes, computed on whole columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. The functions work on the UTF-8 bytes of a
column, so a task handles thousands of documents in a few NumPy calls. Blocks
of a few megabytes bound the temporary memory, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: One random 64-bit value per byte; the seed fixes the hashes across tasks and runs.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**64, 256, np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15 | 5
_powers = {"n": 0}


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64, for blocks of n bytes."""
    if _powers["n"] < n:
        size = max(n, BLOCK + BLOCK // 8)
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def _hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to the next; bytes of value 0 don't count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _tables(len(data))
    weighted = values[data]
    weighted *= up[:len(data)]
    return mix(np.add.reduceat(weighted, starts) * down[starts])


def _blocks(data: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into blocks that end behind a byte at which breaks[byte] holds."""
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + BLOCK)
        while hi < len(data):
            found = np.flatnonzero(breaks[data[hi - 1:hi - 1 + BLOCK]])
            if len(found):
                hi += int(found[0])
                break
            hi = min(len(data), hi + BLOCK)
        yield lo, hi
        lo = hi


def _runs(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray,
          values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes without a break; row starts also part runs."""
    values = np.where(breaks, np.uint64(0), values)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lo, hi in _blocks(data, breaks):
        block = data[lo:hi]
        inside = ~breaks[block]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        first[rows] = inside[rows]
        at = np.flatnonzero(first)
        hashes.append(_hash_runs(block, at, values))
        starts.append(at + lo)
    return np.concatenate(starts), np.concatenate(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and for each row the index of its first word.

    ``lower`` treats A to Z as a to z. The last array has one more entry than
    there are rows, so row r has the words ``first[r]`` up to ``first[r + 1]``.
    """
    starts, hashes = _runs(data, offsets, WHITE, LOWER_VALUES if lower else BYTE_VALUES)
    return hashes, starts, np.searchsorted(starts, offsets)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for the non-empty lines of each row, parted by line feeds."""
    breaks = np.zeros(256, bool)
    breaks[10] = True
    starts, hashes = _runs(data, offsets, breaks, BYTE_VALUES)
    return hashes, starts, np.searchsorted(starts, offsets)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, and for each row the index of its first one.

    Terms are runs of digits, letters and all characters beyond ASCII; A to Z count as a to z.
    """
    breaks = np.ones(256, bool)
    breaks[128:] = False
    breaks[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
    starts, hashes = _runs(data, offsets, breaks, LOWER_VALUES)
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words; windows may cross rows."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * BASE % 2**64
        total += words[k:len(words) - size + 1 + k] * np.uint64(factor)
    return mix(total)


def count_between(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each row has."""
    total = np.zeros(len(offsets), np.int64)
    carried = 0
    for lo in range(0, len(marks), BLOCK):
        running = np.cumsum(marks[lo:lo + BLOCK], dtype=np.int64)
        inside = slice(*np.searchsorted(offsets, (lo + 1, lo + len(running) + 1)))
        total[inside] = carried + running[offsets[inside] - lo - 1]
        carried += int(running[-1])
    return np.diff(total)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def per_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the flags of each row, whose items lie between first[r] and first[r + 1]."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(running[first])


def repeats(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their row, and which equal any other one."""
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    own = keys ^ mix(rows + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = own[order[1:]] == own[order[:-1]]
    later, shared = np.zeros(len(own), bool), np.zeros(len(own), bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return later, shared


def span_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each begin up to each end; equal spans have equal hashes."""
    up, down = _tables(len(words) + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])
    return mix((running[end] - running[begin]) * down[begin] + (end - begin).astype(np.uint64))
