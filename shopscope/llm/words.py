"""Words of whole Arrow text columns as 64-bit numbers, without a Python object per word.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.  Its number is a
polynomial over random byte values, taken from running sums, so the cost per byte is a few array
operations.  Two different words share a number with a chance of about 1 in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20240701)).integers(1, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


def _power_table(length: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, kept for the next call."""
    global _powers
    if _powers.shape[1] < length:
        size = max(length, _SLICE_BYTES + 1)
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of the rows ``first_row`` to ``first_row + len(bounds) - 2`` of a column.

    Row ``r`` of the slice has the words ``bounds[r]`` to ``bounds[r + 1] - 1``; ``start`` and
    ``end`` are their places in ``data``, the slice's bytes with A-Z lower-cased.
    """

    first_row: int
    bounds: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def row_slices(column: pa.Array, most_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows: (first row, row offsets, bytes).

    A null text counts as empty.  A row longer than ``most_bytes`` makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, offsets[row:last + 1] - offsets[row], data[offsets[row]:offsets[last]]
        row = last


def text_slices(texts: list[str], most_chars: int = _SLICE_BYTES) -> Iterator[slice]:
    """Runs of texts with at most so many characters; a longer text is a run of its own."""
    first, held = 0, 0
    for k, text in enumerate(texts):
        if held and held + len(text) > most_chars:
            yield slice(first, k)
            first, held = k, 0
        held += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def text_words(column: pa.Array, letters_only: bool = False) -> Iterator[Words]:
    """The words of a text column, in slices of a few megabytes.

    With ``letters_only``, every ASCII character that is no letter or digit ends a word.
    """
    between = _NO_LETTER if letters_only else _SPACE
    for first_row, offsets, raw in row_slices(column):
        data = _LOWER[raw]
        inside = ~between[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[offsets] = False  # a row's first word does not continue the row before
        start = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[offsets] = False
        end = np.flatnonzero(inside & ~after[1:]) + 1
        power = _power_table(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * power[0, :len(data)], out=sums[1:])
        number = mixed((sums[end] - sums[start]) * power[1, start])
        yield Words(first_row, np.searchsorted(start, offsets), number, start, end, data)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all runs of ``width`` words, and the bounds of each row among them.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    counts = np.diff(words.bounds)
    bounds = np.concatenate(([0], np.cumsum(np.where(counts, np.maximum(counts - width + 1, 1), 0))))
    row = np.repeat(np.arange(len(counts)), np.diff(bounds))
    first = words.bounds[row] + np.arange(bounds[-1]) - bounds[row]
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        there = first + k < words.bounds[row + 1]
        value = np.zeros(len(first), np.uint64)
        value[there] = words.number[first[there] + k]
        out = (out * np.uint64(0xD6E8FEB86659FD93) + value) ^ np.uint64(k)
    return mixed(out), bounds
