"""Words of whole Arrow text columns as numpy arrays.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. These are single bytes in UTF-8, so words are found on the raw bytes of a
column without decoding it. A word's code is a 64-bit hash of its bytes, equal in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20
_HASH_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Texts(NamedTuple):
    """Some rows of a text column: their first row's number, joined UTF-8 bytes and row bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range of every word, and for each row the index of its first word (one entry more than rows)."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def texts(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into groups of whole rows of about ``max_bytes``; a longer text is a group of its own.

    A null text counts as empty.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + max_bytes, "right")) - 1)
        yield Texts(low, raw[at[low] : at[high]], at[low : high + 1] - at[low])
        low = high


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte."""
    return _LOWER[data]


def find_words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray = _INSIDE) -> Words:
    """Find all words; ``letters`` tells for each byte value whether words hold it."""
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, bounds))


_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers


def mix(code: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes (the finishing steps of SplitMix64)."""
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """The 64-bit code of every word."""
    codes = np.empty(len(words.start), np.uint64)
    low = 0
    while low < len(codes):
        base = words.start[low]
        high = max(low + 1, int(np.searchsorted(words.end, base + _HASH_BYTES, "right")))
        size = int(words.end[high - 1] - base)
        power, inverse = _power_tables(max(size, _HASH_BYTES))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        start, end = words.start[low:high] - base, words.end[low:high] - base
        codes[low:high] = (sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)
        low = high
    return mix(codes)


def hash_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit code of every run of ``length`` consecutive word codes; empty if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(max(len(codes) + 1, _HASH_BYTES))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])
