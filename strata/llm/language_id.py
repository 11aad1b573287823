"""Language identification by character language models.

Every language has an interpolated Kneser-Ney model over four characters, stored as sorted arrays
of packed n-grams. A text gets the language whose model needs the fewest bits a character. It is
not accepted if even that model needs more than it does for nearly all texts of its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import bounded_sample, saved
from strata.llm.words import Texts, texts

ORDER = 4
UNKNOWN = "und"
_BITS = 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, the 16-bit symbol of its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint16)
    for point in (*range(0xD800), *range(0xE000, 0x33480)):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = (low ^ (low >> 16) * 0x9E37) & 0xFFFF or 1
    return table


def _grams(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of a block's letters, and the row of each.

    Anything between letters counts as one gap, and every text begins after a gap.
    """
    points = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.bounds]
    symbols = _letters()[points]
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keep = symbols > 0
    keep[1:] |= (symbols[:-1] > 0) & (row[1:] == row[:-1])
    symbols, row = symbols[keep].astype(np.uint64), row[keep]
    grams = symbols.copy()
    for back in range(1, ORDER):
        same = row[back:] == row[:-back]
        grams[back:] |= (symbols[:-back] * same) << np.uint64(_BITS * back)
    return grams, row


class Level(NamedTuple):
    """One order of a model: n-grams with their own share, contexts with the share left to the shorter context."""

    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


class Languages(NamedTuple):
    names: list[str]
    levels: list[list[Level]]
    limits: np.ndarray


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from the longest n-grams down to single characters; shorter ones count the different characters before them."""
    levels = []
    for order in range(ORDER, 0, -1):
        context, where = np.unique(grams >> np.uint64(_BITS), return_inverse=True)
        total, kinds = np.bincount(where, counts), np.bincount(where)
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        levels.append(Level(grams, (counts - discount) / total[where], context, discount * kinds / total))
        if order > 1:
            grams, counts = np.unique(grams & np.uint64((1 << _BITS * (order - 1)) - 1), return_counts=True)
            counts = counts.astype(float)
    return levels


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def log_probability(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log2 of the probability of each n-gram's last character after the ones before it."""
    p = np.full(len(grams), 2.0**-_BITS)
    for order, level in enumerate(reversed(levels), 1):
        part = grams & np.uint64((1 << _BITS * order) - 1)
        p = _found(level.grams, level.share, part, 0.0) + _found(level.contexts, level.rest, part >> np.uint64(_BITS), 1.0) * p
    return np.log2(p)


class Scores:
    """Log-probabilities of n-grams under several models; those of the n-grams seen last are kept in a hashed table."""

    def __init__(self, models: list[list[Level]]):
        self.models = models
        self.bits = max(10, 22 - len(models).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.zeros((len(models), 1 << self.bits))

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _computed(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([log_probability(model, grams) for model in self.models])

    def totals(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """For every row and model, the sum over the row's n-grams."""
        slots = self._slots(grams)
        new = np.unique(grams[self.keys[slots] != grams])
        if len(new):
            at = self._slots(new)
            self.values[:, at] = self._computed(new)
            self.keys[at] = new
        lost = np.flatnonzero(self.keys[slots] != grams)  # others took their slots
        kinds, which = np.unique(grams[lost], return_inverse=True)
        rest = self._computed(kinds)
        result = np.empty((rows, len(self.models)))
        for model, table in enumerate(self.values):
            each = table[slots]
            each[lost] = rest[model][which]
            result[:, model] = np.bincount(row, each, minlength=rows)
        return result


def _bits(block: Texts, scores: Scores) -> tuple[np.ndarray, np.ndarray]:
    """For every row, the bits a character under each model, and the number of characters."""
    grams, row = _grams(block)
    n = len(block.bounds) - 1
    length = np.bincount(row, minlength=n)
    return -scores.totals(grams, row, n) / np.maximum(length, 1)[:, None], length


def learn(labelled: DataFrame, *, max_documents: int = 2_000) -> Languages:
    """Models of every ``lang`` from about ``max_documents`` of its rows, picked by a hash of ``doc_id``.

    A fifth of them calibrates the rejection limits instead. Rows without a language are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    rows = saved(bounded_sample(rows, F.col("doc_id"), max_documents, by="lang"), "language-sample")
    spare = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            for block in texts(batch.column("text")):
                grams, row = _grams(block)
                lang = names.indices.to_numpy()[block.first :][row]
                for code, name in enumerate(names.dictionary.to_pylist()):
                    kinds, counts = np.unique(grams[lang == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(kinds), pa.string()), pa.array(kinds.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                    )

    counted = rows.where(~spare).select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names, levels = [], []
    for name, part in counts.groupby("lang", sort=True):
        grams = part["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        names.append(name)
        levels.append(kneser_ney(grams[order], part["n"].to_numpy(float)[order]))
    model = Languages(names, levels, np.full(len(names), np.inf))
    if not names:
        return model
    usual = identify(rows.where(spare), model, "lang").where(F.col("lang") == F.col("language"))
    limits = dict(usual.groupBy("lang").agg(F.percentile("bits", 0.995)).collect())
    return model._replace(limits=np.array([limits.get(name, np.inf) for name in names]))


def identify(documents: DataFrame, model: Languages, *keep: str) -> DataFrame:
    """``keep`` and the ``language`` of every document's whole text.

    ``bits`` is the cross-entropy a character under that language, ``score`` its share (0 to 1)
    against the other languages, ``accepted`` whether the text looks like that language at all. A
    null text, one without a letter, or a model without languages gives ``UNKNOWN``, score 0.
    """
    documents = documents.select(*keep, F.col("text").alias("_text"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, levels, limits = shared.value
        scores = Scores(levels)
        for batch in batches:
            for block in texts(batch.column("_text")):
                n = len(block.bounds) - 1
                kept = batch.slice(block.first, n).select(keep).columns
                if not names:
                    yield pa.RecordBatch.from_arrays([*kept, pa.array([UNKNOWN] * n), pa.array([None] * n, pa.float64()), pa.array([0.0] * n), pa.array([False] * n)], [*keep, *added])
                    continue
                bits, length = _bits(block, scores)
                best = bits.argmin(1)
                least = bits[np.arange(n), best]
                odds = np.exp2(-(bits - least[:, None]) * np.minimum(length, 50)[:, None])
                known = length > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *kept,
                        pa.array(np.where(known, np.array(names, object)[best], UNKNOWN), pa.string()),
                        pa.array(least, mask=~known),
                        pa.array(np.where(known, 1 / odds.sum(1), 0.0)),
                        pa.array(known & (least <= limits[best])),
                    ],
                    [*keep, *added],
                )

    added = ["language", "bits", "score", "accepted"]
    schema = documents.select(*keep, F.lit("").alias("language"), *(F.lit(0.0).alias(c) for c in ("bits", "score")), F.lit(True).alias("accepted")).schema
    for field in schema:
        field.nullable = True
    return documents.mapInArrow(judge, schema)
