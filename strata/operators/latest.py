"""Latest row per key.

Implemented as an aggregate, ``max_by(row, ordering)``, instead of a ``row_number`` window:
the aggregate combines map-side before the shuffle, so a key delivered millions of times
is reduced inside each input partition and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordering(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ordering compares the tuple left to right; a NULL ranks below every value. Rows equal in
    the whole tuple must be identical copies for the result to be deterministic, so ``order``
    should end with a unique tiebreak. NULL keys form their own group.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max_by(payload, _ordering(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    picked = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.min_by(payload, _ordering(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns])


def latest_with_nulls_last(df: DataFrame, keys: Sequence[str], value: str, tiebreak: Sequence[str]) -> DataFrame:
    """Latest by ``value`` (NULL ranks lowest), then by ``tiebreak``."""
    return latest_per_key(df, keys, [value, *tiebreak])
