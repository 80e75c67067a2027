"""Vectorised word and shingle hashes over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Its 64-bit hash is a polynomial over a random table of byte values, taken for all words
of a column in a few numpy passes over blocks of about a quarter of a megabyte, so memory stays
bounded however long a text or a word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C13
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random odd value for each byte, 0 for white space; with fold_case A-Z count as a-z."""
    values = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    values[_SPACE] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(base: int) -> np.ndarray:
    table = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64 bits (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column as one array, and the bounds of its texts.

    Text i is ``data[bounds[i]:bounds[i + 1]]``; a null text is empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most so many bytes of text in a column, or a single longer one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Position of the first byte of every word; a word never runs on into the next text."""
    word = ~_SPACE[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    start[firsts] = word[firsts]
    return np.flatnonzero(start)


def _long_word(data: np.ndarray, values: np.ndarray) -> np.uint64:
    total, factor = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for at in range(0, len(data), BLOCK_BYTES):
        terms = values[data[at : at + BLOCK_BYTES]]
        total += (terms * _UP[: len(terms)]).sum(dtype=np.uint64) * factor
        factor *= _UP[BLOCK_BYTES]
    return total[0]


def column_words(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and the bounds of each text's words."""
    data, bounds = column_bytes(column)
    starts = word_starts(data, bounds)
    hashes = np.empty(len(starts), dtype=np.uint64)
    ends, values, first = np.append(starts[1:], len(data)), _VALUES[fold_case], 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right"))
        if last <= first:
            hashes[first] = _long_word(data[starts[first] : ends[first]], values)
            first += 1
            continue
        begin, end = starts[first], ends[last - 1]
        own = starts[first:last] - begin
        terms = values[data[begin:end]]
        terms *= _UP[: end - begin]
        hashes[first:last] = np.add.reduceat(terms, own)
        hashes[first:last] *= _DOWN[own]
        first = last
    return mix(hashes), np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; none when there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : k + count]
    return mix(total)


def column_shingles(column: pa.Array, size: int, fold_case: bool = True) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has its whole word sequence as the one shingle; a text without words
    (empty, blank or null) has none.
    """
    words, bounds = column_words(column, fold_case)
    runs = window_hashes(words, size)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        else:
            yield window_hashes(words[begin:end], max(1, end - begin))
