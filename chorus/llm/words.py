"""Hashes of the words of many texts at once, taken from Arrow's own buffers.

A word is a run of bytes that are no separators.  Its hash is a polynomial over
random byte values modulo 2^64, finished by a mixing step, so equal words have
equal hashes in every task and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes; only a longer single text makes a longer run.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(separators: bytes) -> np.ndarray:
    """A random value per byte: 0 for separators, A-Z as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, RUN_BYTES), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


_INVERSE = pow(_BASE, -1, 1 << 64)
_inverses = np.ones(1, np.uint64)


def _inverse_table(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        steps = np.full(max(n, RUN_BYTES), _INVERSE, np.uint64)
        steps[0] = 1
        _inverses = np.multiply.accumulate(steps)
    return _inverses[:n]


def _hash_run(data: np.ndarray, first: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one run of bytes, and where each word begins.  ``first``: where texts begin."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    weights = values[data]
    inside = weights != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = first[first < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    weights *= _power_table(len(data))
    return mix(np.add.reduceat(weights, starts) * _inverse_table(len(data))[starts]), starts


def _word_and_stems(run: np.ndarray, first: np.ndarray, values: np.ndarray, stems: tuple[int, ...]) -> np.ndarray:
    weights = values[run]
    inside = weights != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = first[first < len(run)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(ends) + 1
    weights *= _power_table(len(run))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights, dtype=np.uint64)])
    scale = _inverse_table(len(run))[starts]
    found = [mix((sums[ends] - sums[starts]) * scale)]
    for size in stems:
        stem = mix((sums[np.minimum(starts + size, ends)] - sums[starts]) * scale)
        found.append(np.where(starts + size < ends, stem, np.uint64(0)))
    return np.vstack([*found, starts.astype(np.uint64)])


def hashed_stems(column: pa.Array, values: np.ndarray, stems: tuple[int, ...]) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, table) for every row: a column per word with its hash and those of its first bytes.

    The first line has whole words, the next ones the beginnings of the lengths
    ``stems``, or 0 where the word is no longer than that.  A long text comes in
    several tables, each ending where a word does.
    """
    if not len(column):
        return
    offsets, data = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1))
        run = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        if len(run) > RUN_BYTES:
            for piece in _pieces(run, values):
                yield row, _word_and_stems(piece, np.zeros(1, np.int64), values, stems)[:-1]
        elif len(run):
            found = _word_and_stems(run, bounds[:-1], values, stems)
            cuts = np.searchsorted(found[-1].astype(np.int64), bounds)
            for k in range(end - row):
                yield row + k, found[:-1, cuts[k] : cuts[k + 1]]
        row = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def hashed_words(column: pa.Array, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, hashes of its words in order) for every row; null counts as empty."""
    if not len(column):
        return
    offsets, data = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1)
        end = min(end, rows)
        run = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        if len(run) > RUN_BYTES:
            yield row, _hash_long(run, values)
        else:
            hashes, starts = _hash_run(run, bounds[:-1], values)
            cuts = np.searchsorted(starts, bounds)
            for k in range(end - row):
                yield row + k, hashes[cuts[k] : cuts[k + 1]]
        row = end


def _pieces(run: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in pieces that end at a separator."""
    at = 0
    while at < len(run):
        end = at + RUN_BYTES
        while end < len(run):
            gaps = np.flatnonzero(values[run[end : end + RUN_BYTES]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end += RUN_BYTES
        yield run[at:end]
        at = end


def _hash_long(run: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.concatenate([_hash_run(piece, np.zeros(1, np.int64), values)[0] for piece in _pieces(run, values)])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run of its own."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = words[:count].copy()
    for k in range(1, size):
        total = mix(total) * np.uint64(_BASE) + words[k : k + count]
    total = mix(total + np.uint64(size))
    total.sort()
    return total[np.append(True, total[1:] != total[:-1])]
