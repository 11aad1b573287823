"""Counts that describe a text: words, characters by kind, repeated lines and repeated phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Texts, Words, find_words, hash_words, mix, texts

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_stutters",
)
SYMBOLS = b"#*$%&|<>"

_SPACE, _LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _OTHER, _INNER = range(8)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[97:123] = _LOWER
_KIND[65:91] = _UPPER
_KIND[48:58] = _DIGIT
_KIND[list(b".,;:!?")] = _MARK
_KIND[list(SYMBOLS)] = _SYMBOL
_KIND[128:192] = _INNER  # continuation bytes: no character of their own


def _keyed(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Codes that differ between rows, so that one sort serves all rows of a block."""
    return mix(codes ^ (rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))


def _distinct(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many different codes each of ``n`` rows has."""
    _, first = np.unique(_keyed(codes, rows), return_index=True)
    return np.bincount(rows[first], minlength=n)


def _repeated_lines(block: Texts, words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines that have a word, and those of them that equal an earlier line."""
    cuts = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.bounds[:-1], cuts + 1]))
    end = np.sort(np.concatenate([block.bounds[1:], cuts]))
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    row = np.searchsorted(block.bounds, start, "right") - 1
    lines = np.bincount(row, minlength=n)
    return lines, lines - _distinct(hash_words(block.data, Words(start, end, start)), row, n)


def count_block(block: Texts) -> dict[str, np.ndarray]:
    """``COUNTS`` of every row of one block of texts."""
    n = len(block.bounds) - 1
    kinds = np.bincount(
        np.repeat(np.arange(n, dtype=np.int64) * 8, np.diff(block.bounds)) + _KIND[block.data], minlength=8 * n
    ).reshape(n, 8)
    words = find_words(block.data, block.bounds)
    codes = hash_words(block.data, words)
    row = np.repeat(np.arange(n), np.diff(words.bounds))
    covered = np.zeros(len(codes), bool)
    stutters = np.zeros(len(codes), bool)
    stutters[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    whole = np.flatnonzero(row[2:] == row[:-2]) if len(codes) > 2 else np.zeros(0, np.int64)
    if len(whole):
        phrase = codes[whole] + codes[whole + 1] * np.uint64(0xA24BAED4963EE407) + codes[whole + 2] * np.uint64(0x9FB21C651E98DF25)
        _, group, size = np.unique(_keyed(mix(phrase), row[whole]), return_inverse=True, return_counts=True)
        again = whole[size[group] > 1]
        for step in range(3):
            covered[again + step] = True
    lines, repeated = _repeated_lines(block, words, n)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": kinds[:, _LOWER:_INNER].sum(1),
        "n_symbols": kinds[:, _SYMBOL],
        "n_dup_lines": repeated,
        "n_repeat_words": np.bincount(row[covered], minlength=n),
        "n_lines": lines,
        "n_upper": kinds[:, _UPPER],
        "n_digits": kinds[:, _DIGIT],
        "n_marks": kinds[:, _MARK],
        "n_distinct_words": _distinct(codes, row, n),
        "n_stutters": np.bincount(row[stutters], minlength=n),
    }


def text_counts(documents: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with the ``COUNTS`` of its whole text (null: empty), as longs.

    Characters are code points. ``n_repeat_words`` counts the words in three-word phrases that the
    text has twice or more; ``n_stutters`` counts words equal to the word before.
    """
    documents = documents.select(*keep, F.col(text).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in texts(batch.column("_text")):
                kept = batch.slice(block.first, len(block.bounds) - 1).select(keep)
                counts = count_block(block)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], [*keep, *COUNTS]
                )

    schema = documents.select(*keep, *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema
    return documents.mapInArrow(count, schema)
