"""Words and word hashes of whole Arrow text columns, computed with NumPy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, or other than the bytes of another table. All words of a chunk of texts are hashed together: a
running polynomial sum over the bytes gives the hash of any stretch as the
difference of two sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
# All ASCII characters but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of about :data:`CHUNK_BYTES` bytes.

    Yields ``(first, last, data, bounds)``: the rows ``first`` to ``last - 1``,
    their UTF-8 bytes and the ``last - first + 1`` places where texts begin
    and end. A null text is empty. A text is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and where each text's words begin in that list."""
    space = breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.empty(len(data), bool)
    before[:1] = True
    before[1:] = space[:-1]
    after = np.empty(len(data), bool)
    after[-1:] = True
    after[:-1] = space[1:]
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin in that list."""
    starts, ends, at = word_spans(data, bounds)
    return hashes_of(data, starts, ends, lower), at


def hashes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes; with ``lower``, A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, U64)
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, U64)
    sums[0] = 0
    np.cumsum((LOWER[data] if lower else data).astype(U64) * up[1:] + up[1:], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on, as far as there are so many."""
    n = max(0, len(hashes) - width + 1)
    found = hashes[:n].copy()
    for k in range(1, width):
        found = mix(found) + hashes[k:n + k]
    return found
